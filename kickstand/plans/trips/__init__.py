"""Trip pipelines: cleaning, loading and auditing the monthly archives, plus ride reports."""
