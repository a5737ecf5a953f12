"""Jobs over a folder of stored tables, each ``(spark, tables_dir) -> DataFrame``.

`preparation` (parsing, cleaning, title words), `reporting` (per-term and
per-word reports, watch list, requests), `evaluation` (folds and ROC on a
stand-in score), `training` (train and score modes, cross-validation) and
`streams` (streaming and merge).
"""
