"""bundleflow: reconcile append-only release manifests and publish them as signed records.

The library is a set of PySpark DataFrame jobs:

* ``sources``   read manifests, key metadata, receipt stores and gateway ledgers;
* ``functions`` column expressions (size validation, descriptors, canonical JSON);
* ``operators`` DataFrame-to-DataFrame steps (reconcile, admission, signing, publishing, audits);
* ``plans``     end-to-end jobs, one per named query, each taking ``(spark, tables_dir)``;
* ``streaming`` Structured Streaming versions of loading, reconciling and admitting.
"""

__version__ = "0.1.0"
