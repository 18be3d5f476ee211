"""Fields parsed from site photo file names such as ``2017-1.jpg`` or ``2018 -2.png``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A site photo name starts with its year, optionally followed by a dash and the photo's sequence number.
YEAR_PATTERN = r"^\s*(\d{4})"
SEQUENCE_PATTERN = r"^\s*\d{4}\s*-\s*(\d+)"
# Sequence numbers 1-2 fall in the first quarter, 3-4 in the second, 5 in the third and 6 in the fourth.
SEQUENCE_QUARTERS = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 4}


def image_name_fields(name: Column) -> Column:
    """Struct of name_year, sequence (1 when the name has none), image_date (January 1 of the year) and quarter.

    Names that do not start with a year give NULL fields; sequences outside 1-6 have no quarter.
    """
    year = F.regexp_extract(name, YEAR_PATTERN, 1).try_cast("int")
    seq_text = F.regexp_extract(name, SEQUENCE_PATTERN, 1)
    seq = F.when(year.isNull(), F.lit(None)).when(seq_text == "", F.lit(1)).otherwise(seq_text.try_cast("int"))
    quarter = None
    for s, q in SEQUENCE_QUARTERS.items():
        quarter = F.when(seq == s, F.lit(q)) if quarter is None else quarter.when(seq == s, F.lit(q))
    return F.struct(
        year.alias("name_year"),
        seq.cast("int").alias("sequence"),
        F.make_date(year, F.lit(1), F.lit(1)).alias("image_date"),
        quarter.cast("int").alias("quarter"),
    )
