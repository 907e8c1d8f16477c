"""DataFrame -> DataFrame operators: normalisation, quality, reports,
measures, dashboards and profiles."""
