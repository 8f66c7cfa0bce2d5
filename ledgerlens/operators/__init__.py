"""Generic DataFrame operators: quality checks, rules, missing-value analysis,
outlier detection, cleaning, cascading deletes, audit, state and star schema."""
