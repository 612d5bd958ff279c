"""Reader for provider price histories stored as one CSV file per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.text import parse_date, parse_decimal
from barloom.schemas import require_columns
from barloom.sources.responses import PROVIDER_FIELDS

_DATE_HEADER = "date"


def read_symbol_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files such as ``QALDO.csv`` as untagged raw bars, using the file name as the symbol.

    All files must have the same header, with ``date`` and the provider's five fields; other columns
    are dropped. As with JSON responses, non-numeric values become null and invalid dates are errors.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, pathGlobFilter="*.csv"
    )
    require_columns(raw_df, [_DATE_HEADER, *PROVIDER_FIELDS.values()], path)
    file_name = F.col("_metadata.file_name")
    bad_date_error = F.raise_error(
        F.format_string("bad date %s in %s", _DATE_HEADER, file_name)
    )
    # The file name is URL-encoded, except that plus signs are literal.
    symbol = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return raw_df.select(
        F.coalesce(parse_date(F.col(_DATE_HEADER)), bad_date_error).alias("trade_date"),
        *(
            parse_decimal(F.col(f"`{field}`")).alias(name)
            for name, field in PROVIDER_FIELDS.items()
        ),
        F.regexp_replace(symbol, r"\.csv\z", "").alias("symbol"),
    )
