"""A lending-risk warehouse on PySpark.

Raw application, bureau, loan and payment files are cleaned and loaded into six validated tables
(``ingest``), modelled as a star schema (``marts``), tested (``quality``) and reported on (``reports``,
``models``). ``plans`` chains these steps into end-to-end jobs and ``streaming`` runs them continuously.
"""

__version__ = "0.1.0"
