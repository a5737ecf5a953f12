"""gavel: auction-listing sale prediction as Spark jobs.

Stored search-result pages become listings (`gavel.operators.parse`), cleaned
listings (`clean`), title-word features (`lexicon`, `features`), boosted-tree
sale models (`model`) and evaluation tables (`evaluate`, `reports`). The jobs
in `gavel.plans` run these over a folder of stored tables; `gavel.streaming`
keeps the same results current as pages and requests arrive.
"""
