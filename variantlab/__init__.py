"""variantlab: clinical and tumour variant analytics as Spark DataFrame operators.

Sub-packages:

- ``functions``: shared column expressions and fixed vocabularies (gene panel, labels).
- ``sources``: declared input schemas, loaders, stage writers and stored API responses.
- ``operators``: DataFrame -> DataFrame building blocks (filters, joins, aggregates).
- ``plans``: end-to-end jobs over a folder of input tables; each returns a DataFrame.
- ``ml``: feature preparation, trainers, metrics and tree explanations on Spark ML.
- ``streaming``: incremental and streaming versions of the ingest and recurrence jobs.
"""
