"""Text normalisation that replaces numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lowercase units of length, mass, volume, time, currency and proportion.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot
    feet ft yard yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces oz pound
    pounds lb lbs ton tons ml liter liters litre litres gallon gallons cup cups second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars
    euro euros $ € £ ¥ % percent ° degree degrees
""".split()
# Words that often start a sentence, so capitalisation doesn't indicate a proper name.
SENTENCE_STARTERS = """
    a after an and at but by each find for from he how i if in it of on she that the then there they
    this to we what when where which who why with you
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
# Placeholder codes. All other tokens in a template are represented by their hash.
NUMBER, UNIT, NAME = 1, 2, 3


def is_slot(code: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return code.between(NUMBER, NAME)


def build_hashed_windows(df: DataFrame, key_cols: list[str], window: int) -> DataFrame:
    """Return two rows per sliding word window: its ``verbatim`` hash and its template hash."""

    def encode_token(word: Column, index: Column) -> Column:
        is_capitalised = F.ascii(F.get("written", index)) != F.ascii(word)
        return (
            F.when(word.between("0", ":"), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_capitalised & ~word.isin(SENTENCE_STARTERS), NAME)
            .otherwise(F.get("literal", index))
        )

    def slice_window(col_name: str) -> Column:
        return F.slice(col_name, F.col("start"), window)

    length = F.size("written")
    starts = F.when(length >= window, F.sequence(F.lit(1), length - window + 1))
    hashes = F.array(
        *(
            F.xxhash64(F.lit(view), slice_window(view))
            for view in ("literal", "template")
        )
    )
    return (
        df.select(
            *key_cols,
            F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0).alias("written"),
        )
        .withColumn("words", F.split(F.lower(F.array_join("written", " ")), " "))
        .withColumn("literal", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("template", F.transform("words", encode_token))
        .select("*", length.alias("length"), F.explode(starts).alias("start"))
        .select("*", F.posexplode(hashes).alias("view", "window_hash"))
        .select(
            *key_cols,
            "length",
            "start",
            "window_hash",
            (F.col("view") == 0).alias("verbatim"),
            slice_window("words").alias("words"),
            slice_window("template").alias("template"),
        )
    )
