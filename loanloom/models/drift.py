"""Population drift between current applicants and the stored borrowers behind the reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, when

from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean_values
from loanloom.operators.divergence import compute_divergence
from loanloom.operators.frames import union_with_label
from loanloom.operators.ranking import first_per_key
from loanloom.schemas import BORROWERS, RAW_APPLICATIONS
from loanloom.sources.folder import TableProvider

# Incomes are bucketed into fixed-width bands for comparison. The last band has no upper bound.
INCOME_BAND_WIDTH = 50_000
MAX_INCOME_BAND = 10


def population_stability(raw: TableProvider, stored: TableProvider) -> DataFrame:
    """Compute the population ``stability_index`` (PSI) per attribute between stored borrowers and applicants.

    Each applicant with a valid application is counted once. As a rule of thumb, a PSI below 0.1 indicates
    no drift, and a PSI above 0.25 indicates that the model should be retrained.
    """
    validated_df = screening.validate_applications(
        clean_values(raw[RAW_APPLICATIONS.name], RAW_APPLICATIONS)
    )
    key, *attributes = BORROWERS.schema.names
    applicants_df = first_per_key(
        screening.accepted(validated_df).select(key, *attributes), [key]
    )
    income_band = floor(col("income") / INCOME_BAND_WIDTH)
    populations_df = union_with_label(
        {"stored": stored[BORROWERS.name], "applying": applicants_df}, "population"
    ).withColumn(
        "income",
        when(income_band > MAX_INCOME_BAND, MAX_INCOME_BAND).otherwise(income_band),
    )
    return compute_divergence(
        populations_df, attributes, col("population") == "stored", "stability_index"
    )
