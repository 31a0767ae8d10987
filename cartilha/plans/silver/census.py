"""Income, adult literacy and urban share of each municipality, from a single census."""

from pyspark.sql import DataFrame

from cartilha.functions.text import read_number
from cartilha.sources.lake import Table
from cartilha.sources.schemas import CENSUS_METRICS, ddl_fields

CENSUS_SOURCE = "socioeconomico_municipio"


def clean_census(raw_df: DataFrame) -> DataFrame:
    """Cast metrics (null if unparseable) and deduplicate. A municipality's rows are identical."""
    metrics = {name: read_number(name) for name in CENSUS_METRICS}
    return raw_df.withColumns(metrics).dropDuplicates(["id_municipio"])


CENSUS = Table(
    "silver",
    "socioeconomico_municipio_tratado",
    f"id_municipio string, {ddl_fields('double', *CENSUS_METRICS)}",
    lambda lake: clean_census(lake.raw(CENSUS_SOURCE)),
)
