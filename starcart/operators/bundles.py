"""Pack many short string columns into one to reduce shuffle size.

Each column of a shuffled row has its own offset, length and padding. For short strings, this
overhead exceeds the data itself, even after compression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUNDLE = "_bundle"
_FIELD_SEPARATOR = "\x1f"
# A lone escape encodes null. In a value, escape + 0 encodes the escape and escape + 1 the separator.
_ESCAPE = "\x1e"
_ESCAPE_SEQUENCES = ((_ESCAPE, f"{_ESCAPE}0"), (_FIELD_SEPARATOR, f"{_ESCAPE}1"))


@dataclass(frozen=True)
class TextBundle:
    """String ``columns`` packed into one. All values round-trip, including empty strings and null."""

    columns: tuple[str, ...]

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the string columns with a single packed column."""

        def encode_field(value: Column) -> Column:
            for char, escaped in _ESCAPE_SEQUENCES:
                value = F.replace(value, F.lit(char), F.lit(escaped))
            return F.coalesce(value, F.lit(_ESCAPE))

        bundle = F.concat_ws(
            _FIELD_SEPARATOR, *(encode_field(F.col(name)) for name in self.columns)
        )
        return df.withColumn(_BUNDLE, bundle).drop(*self.columns)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the string columns. A null bundle, as on an unmatched join row, gives all nulls."""

        def decode_field(index: int) -> Column:
            prefix = F.substring_index(_BUNDLE, _FIELD_SEPARATOR, index + 1)
            value = F.nullif(
                F.substring_index(prefix, _FIELD_SEPARATOR, -1), F.lit(_ESCAPE)
            )
            for char, escaped in reversed(_ESCAPE_SEQUENCES):
                value = F.replace(value, F.lit(escaped), F.lit(char))
            return value

        decoded_columns = {
            name: decode_field(index) for index, name in enumerate(self.columns)
        }
        return df.withColumns(decoded_columns).drop(_BUNDLE)
