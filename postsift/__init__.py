"""postsift: the data work around classifying job postings, on Spark.

Labelled and unlabelled postings are cleaned, split into stratified folds,
balanced, augmented and encoded; stored class probabilities of trained models
are de-duplicated, scored, averaged and blended. Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Subpackages:
    sources    -- table schemas, readers that fail fast, and sinks
    functions  -- Column -> Column builders (text rules, probabilities, losses)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- named jobs taking (spark, table_dir) and returning a DataFrame
    streaming  -- the same work on data that arrives as a stream
"""

__version__ = "0.1.0"
