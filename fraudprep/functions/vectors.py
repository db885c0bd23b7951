"""Conversions between the three feature vector representations.

A *compact* vector is an ``array<double>`` of the numeric features followed by the one-hot index of
each categorical feature, or ``NO_POSITION``. Its size is independent of category cardinality, so it
is the format used for searches and shuffles. A *dense* vector contains every element. A *stored*
vector is the struct that MLlib uses to serialize vectors to Parquet. It is sparse if there are
categorical features, and is read back as an MLlib vector.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr
from pyspark.sql.types import StructField, StructType

NO_POSITION = -1


@dataclass(frozen=True)
class VectorLayout:
    """Layout of ``numeric`` numeric features followed by a one-hot block per ``block_widths`` entry.

    The methods take the names of columns that contain compact vectors.
    """

    numeric: int
    block_widths: tuple[int, ...] = ()

    @property
    def length(self) -> int:
        return self.numeric + sum(self.block_widths)

    @property
    def compact_length(self) -> int:
        return self.numeric + len(self.block_widths)

    def dense(self, vector_col: str) -> Column:
        """Convert a compact vector to the dense format."""
        offsets = accumulate(self.block_widths, initial=self.numeric)
        blocks = [
            f"""IF({position} = {NO_POSITION}, array_repeat(0d, {width}),
                array_insert(array_repeat(0d, {width - 1}), {position} - {offset - 1}, 1d))"""
            for position, offset, width in zip(
                self._positions(vector_col), offsets, self.block_widths
            )
        ]
        return concat(F.slice(vector_col, 1, self.numeric), *map(expr, blocks))

    def stored(self, vector_col: str) -> Column:
        """Convert a compact vector to the stored format."""
        indicators = [(position, "1d") for position in self._positions(vector_col)]
        return self._struct(f"slice({vector_col}, 1, {self.numeric})", indicators)

    def stored_between(self, start: str, end: str, fraction: str) -> Column:
        """Linearly interpolate ``start + fraction * (end - start)``, returning a stored vector."""
        numeric_sql = _array_sql(
            f"{start}[{dim}] + {fraction} * ({end}[{dim}] - {start}[{dim}])"
            for dim in range(self.numeric)
        )
        indicators = []
        for a, b in zip(self._positions(start), self._positions(end)):
            lower = f"IF({a} = {b}, {NO_POSITION}, least({a}, {b}))"
            upper = f"greatest({a}, {b})"
            indicators.append((lower, f"IF({a} < {b}, 1 - {fraction}, {fraction})"))
            indicators.append(
                (upper, f"IF({a} = {b}, 1d, IF({a} > {b}, 1 - {fraction}, {fraction}))")
            )
        return self._struct(numeric_sql, indicators)

    def _positions(self, vector_col: str) -> list[str]:
        return [
            f"int({vector_col}[{dim}])"
            for dim in range(self.numeric, self.compact_length)
        ]

    def _struct(
        self, numeric_sql: str, indicators: Sequence[tuple[str, str]]
    ) -> Column:
        """Build the MLlib struct. ``indicators`` are SQL (index, value) pairs in ascending order."""
        vector_type = "1Y"
        size = "int(NULL)"
        indices = "CAST(NULL AS array<int>)"
        values = numeric_sql
        if indicators:
            positions = _array_sql(
                [*map(str, range(self.numeric)), *(index for index, _ in indicators)]
            )
            weights = _array_sql(
                f"IF({index} < 0, {NO_POSITION}, {value})"
                for index, value in indicators
            )
            vector_type = "0Y"
            size = self.length
            indices = f"array_remove({positions}, {NO_POSITION})"
            values = f"concat({numeric_sql}, array_remove({weights}, {NO_POSITION}d))"
        fields = f"'type', {vector_type}, 'size', {size}, 'indices', {indices}, 'values', {values}"
        return expr(f"named_struct({fields})")


def with_vector_type(schema: StructType, vector_col: str) -> StructType:
    """Return the schema for reading a Parquet column of stored vectors as MLlib vectors."""
    return StructType(
        [
            StructField(vector_col, VectorUDT()) if field.name == vector_col else field
            for field in schema
        ]
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
