"""Jobs: compositions of sources and operators into results and writes."""
