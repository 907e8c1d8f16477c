"""Corpus operators against plain restatements, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seclake.llm import chat_format, mixing, piece_sampling, quality_model, quality_rules, simhash, spot_signatures, suffix_dedup, token_records, toxicity
from seclake.llm.columns import words_of
from tests.compare import data_dir

SCHEMA = "doc_id long, text string, name string, fp long"
WORDS = "the river of stones and a quiet harbour in winter light was near old wooden bridges with many small boats".split()


def _texts() -> list[tuple]:
    """Made-up documents: copies, shared passages, repeats, odd and empty texts. Two columns clash with names used inside."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(9) or "") for _ in range(n))
    shared, long = prose(60), prose(3000)
    texts = [None, "", " ", "é", "𝄞\x00▁ x", "a\n\na\n", "to " * 200, long, long + " end", shared, prose(20) + shared + prose(30), prose(40) + shared,
             long[:900], "x" * 450, *[prose(80) for _ in range(12)]]
    return [(i, text, "n", 7) for i, text in enumerate(texts)] + [(9, texts[9], "n", 7), (None, texts[10], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(rows, expected):
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_repeated_words_and_lines(docs):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen, lines = Counter(windows), [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        return len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}), len(lines) - len(set(lines))

    t = F.coalesce("text", F.lit(""))
    _same(docs.select(quality_rules.repeated_words(words_of(t)), quality_rules.duplicate_lines(t)).collect(), [count(row[1]) for row in _texts()])


def test_cascade_order_does_not_change_what_is_kept(docs, empty):
    rules = [*quality_rules.BASE_RULES, *quality_rules.PROSE_RULES]
    fitted = quality_rules.fit_cascade(docs, rules)
    assert {r.name for r in fitted} == {r.name for r in rules}
    kept = lambda order: docs.where(quality_rules.rejected_by(F.col("text"), order).isNull())
    _same(kept(fitted).collect(), [tuple(r) for r in kept(rules[::-1]).collect()])
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_near_duplicate_groups(docs, empty, spark):
    rows = [(r[0], simhash.fingerprint(r[1])) for r in _texts()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    found = simhash.group_near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    _same(found, [(k, f, least[g]) for (k, f), g in zip(rows, group)])
    assert simhash.keep_one_of_each(docs).count() == len(set(group))
    assert simhash.group_near_duplicates(empty).count() == 0


def test_different_texts_under_null_and_repeated_keys_are_kept(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(6)]
    rows = [*zip([None, None, None, 5, 5, 6], texts), (None, texts[0]), (7, texts[3])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    _same(kept, rows[:6])


def test_large_shards_split_at_vantage_points_lose_no_link(spark):
    rng = random.Random(5)
    near = [rng.getrandbits(63)]
    for _ in range(800):  # a walk whose steps change a few bits
        near.append(near[-1] ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 7))))
    prints = spark.createDataFrame([(x,) for x in set(near)], "fp long")
    groups = lambda rows: simhash.connected_components(simhash.near_links(prints, shard_rows=rows)).collect()
    assert sorted(groups(10)) == sorted(groups(10**6))


def test_repeats_are_removed_to_the_byte(docs, empty):
    texts = [(row[1] or "").encode() for row in _texts()]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for t in texts:
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        expected.append((bytes(b for i, b in enumerate(t) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    _same(suffix_dedup.remove_repeats(docs).select("kept", "n_removed", "n_spans").collect(), expected)
    assert suffix_dedup.drop_repeated_passages(docs).columns == docs.columns
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_passage_shared_in_many_surroundings_is_not_gathered_in_one_task(spark):
    rng = random.Random(4)
    word = lambda: f"{rng.getrandbits(60):x} "
    line, passage = "".join(word() for _ in range(8)), "".join(word() for _ in range(18))
    texts = ["".join(word() for _ in range(20)) + rng.choice([line, passage]) + "".join(word() for _ in range(20)) for _ in range(300)]
    cut = suffix_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    shared = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    gone = [len({j for i in range(len(text) - 199) if shared[text[i:i + 200]] > 1 for j in range(i, i + 200)}) for text in texts]
    _same(cut.select("row.doc_id", "n_removed").collect(), list(enumerate(gone)))
    assert 0 in gone and max(gone) >= len(passage)
    assert not re.search(r"hashpartitioning\(bucket#\w+, \d+\)", cut._jdf.queryExecution().toString())


def test_token_records_read_back_what_the_tokenizer_gives(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(_texts(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*plain.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((row[0], start, zlib.crc32(ids)))
        start += len(ids) // 4
    files = token_records.write_token_records(docs, f"file://{tmp_path}/a", path)
    _same(token_records.read_token_records(spark, files).select("key", "start", F.crc32("ids")).collect(), expected)
    key, ids = token_records.read_at(f"{files[-1].path}", files[-1].records - 1)
    assert key == expected[-1][0] and zlib.crc32(ids.tobytes()) == expected[-1][2]
    assert token_records.read_token_records(spark, token_records.write_token_records(empty, f"file://{tmp_path}/b", path)).count() == 0
    record = bytearray((tmp_path / "a" / f"{os.path.basename(files[-1].path)}.records").read_bytes())
    record[15] ^= 1
    (tmp_path / "damaged").write_bytes(record)
    with open(tmp_path / "damaged", "rb") as file, pytest.raises(ValueError):
        token_records.read_record(file)


def test_chunks_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, plain, encoder = random.Random(5), Tokenizer.from_file(path), token_records.ChunkEncoder(path)
    parts = ["a", "B", "é", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "'s", "9", "!", "<|endoftext|>", "𝄞", "​", "\x00", "\x1e"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    expected = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    assert list(encoder.encode_in_groups(texts)) == expected
    assert [found for text in texts for found in encoder.encode([text])] == expected


def test_chat_turns_and_loss_read_back(spark):
    # Made-up turns full of control strings.
    rng = random.Random(1)
    parts = ["<", "|", "\\", "[", "INST]", "/", "s>", "</s>", "é", "turn|>", "<|end|>", "\n"]
    rows = [(i // 3, i % 3, rng.choice(["user", "assistant", None]), "".join(rng.choices(parts, k=rng.randrange(12))) or None) for i in range(900)]
    found = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 300
    for row in found:
        turns = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert chat_format.read_turns(row.formatted) == turns
        assert chat_format.read_loss(row.formatted, row.loss) == "".join(t for r, t in turns if r == "assistant")


def test_long_conversations_come_in_parts(spark):
    # Made-up turns; most belong to no conversation.
    rng = random.Random(2)
    rows = [(rng.choice([None, None, 1, 2]), i, rng.choice(["user", "assistant"]), "é<|end|>" * rng.randrange(30)) for i in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat_format.format_conversations(turns, 50_000).collect()
    assert max(len(p.formatted.encode()) for p in parts) < 51_000
    whole = []
    for key in (None, 1, 2):
        own, at = sorted((p for p in parts if p.conv_id == key), key=lambda p: p.start), 0
        for p in own:
            assert p.start == at
            at += len(p.formatted.encode())
        said = [(r, t) for c, _, r, t in rows if c == key]
        learned = "".join(t for r, t in said if r == "assistant")
        assert [turn for p in own for turn in chat_format.read_turns(p.formatted)] == said
        assert "".join(chat_format.read_loss(p.formatted, p.loss, p.start) for p in own) == learned
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        whole.append((key, len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(learned), sha(learned), sum(len(p.formatted) for p in own)))
    _same(chat_format.conversation_digests(turns, 50_000).collect(), whole)


def test_sampled_segmentations_follow_their_distribution(docs, empty):
    pieces = piece_sampling.Pieces(piece_sampling.default_model())
    keys = np.random.default_rng(1).integers(0, 1 << 62, 20_000).astype(np.uint64)
    (_, logp, _, ids, ends), (_, _, _, second, after) = piece_sampling.sample_texts(pieces, keys, ["hel"] * len(keys), 2)
    cut = [tuple(ids[a:b]) for a, b in zip(ends, ends[1:])]
    assert all(c != tuple(second[a:b]) for c, a, b in zip(cut, after, after[1:]))
    for way, n in Counter(cut).items():
        chance = float(np.exp(logp[cut.index(way)]))
        assert abs(n / len(cut) - chance) < 5 * (chance / len(cut)) ** 0.5 + 1e-4
    rows = piece_sampling.sample_segmentations(docs, piece_sampling.default_model()).collect()
    assert all(r.decoded_equal and 0 <= r.inclusion <= 1 for r in rows) and len(rows) > len(_texts())
    assert piece_sampling.sample_segmentations(empty, piece_sampling.default_model()).count() == 0


def test_chances_hold_in_very_long_words():
    pieces = piece_sampling.Pieces(piece_sampling.default_model())
    chances = {pieces.bytes[i]: float(pieces.logp[i]) for i in range(len(pieces.bytes)) if pieces.logp[i] > piece_sampling.NONE}
    text = "".join(random.Random(6).choices("abcdefgh", k=20_000))
    (_, logp, _, ids, _), = piece_sampling.sample_texts(pieces, np.array([1], np.uint64), [text], 1)
    word, total = f" {text}".encode(), [0.0]
    for end in range(1, len(word) + 1):
        total.append(np.logaddexp.reduce([total[start] + chances[word[start:end]] for start in range(max(0, end - pieces.longest), end) if word[start:end] in chances]))
    assert abs(logp[0] - (pieces.logp[ids].astype(float).sum() - total[-1])) < 0.01


def test_similar_fingerprints_are_grouped(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", spot_signatures.signatures(F.col("text")).alias("signatures"))
    sets = {r.doc_id: set(r.signatures) for r in rows.collect()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    _same(spot_signatures.similar_groups(rows).collect(), list(group.items()))


@pytest.mark.parametrize("score, label, threshold", [(quality_model.quality_scores, "quality", 0.3), (toxicity.toxicity_scores, "toxic", 0.5)])
def test_classifiers_on_held_out_rows(spark, score, label, threshold):
    folder = data_dir("sf0.1")
    rows = score(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").select("score", label).collect()
    assert sum((r.score >= threshold) == r[label] for r in rows) >= 0.95 * len(rows)


def test_classifiers_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality_model.score_quality(docs, none), toxicity.score_toxicity(docs, none)):
        assert scored.where("score between 0 and 1").count() == len(_texts())


def test_mixing_meets_reachable_targets(spark, empty):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rates = mixing.document_rates(spark, folder)
    total, *shares = rates.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p_{d}")) for d in mixing.DOMAINS]).first()
    assert all(abs(share / total - mixing.TARGETS[d]) < 0.04 for d, share in zip(mixing.DOMAINS, shares))
    assert rates.where("rate < 0").count() == 0
    assert mixing.mix_documents(empty, labels).count() == 0


def test_toxic_words_are_learned_whole_and_by_their_beginnings(spark):
    # Made-up texts; the insults are mild ones.
    rng = random.Random(2)
    clean = [" ".join(rng.choices([*WORDS, "path", "worth"], k=30)) for _ in range(60)]
    toxic = [f"{text} you {rng.choice(['pathetic', 'pathetically', 'worthless', 'worthlessness'])}" for text in clean]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([(t, 0.0) for t in clean] + [(t, 1.0) for t in toxic], "text string, label double"))
    assert {"pathetic", "worthless", "you"} <= lexicon and lexicon.isdisjoint({"path", "worth", *WORDS})
