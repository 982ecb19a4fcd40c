"""The catalogue jobs: cleaning, warehouse model, analyses, report tables, quality checks,
change-feed handling, and `jobs`, their entry points over a folder of input tables."""
