"""Apply the fill-in-the-middle (FIM) transformation to texts for training autoregressive models.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022. Spark
derives the split points and the format from a hash of each id, and assembles the output. Python
only resolves the split points to offsets, using :mod:`rosterlink.llm.fenwick`, and returns five
integers per text.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.fenwick import UnitIndex
from rosterlink.llm.tasks import column, ship_library, get_unused_column_name
from rosterlink.llm.texts import SPACE, from_binary_array, slice_by_bytes

_SPLIT_POINTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars"],
        pa.int64(),
    )
)
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        # Reject overlaps, or a sentinel and its adjacent text could form another sentinel.
        tokens = astuple(self)
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in product(tokens, tokens)
            for size in range(1, len(right))
        )
        if has_substring or has_overlap:
            raise ValueError("no sentinel may hold another, or end as one begins")


def _starts_word(data: np.ndarray) -> np.ndarray:
    is_whitespace = (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    return is_whitespace & ~np.roll(is_whitespace, 1)


def _starts_line(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


_UNIT_STARTS = {
    "word": _starts_word,
    "line": _starts_line,
    "character": _starts_character,
}


def rearrange_for_infilling(
    docs: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 80,
    unit: str = "word",
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    About ``percent`` of the texts are split at two unit boundaries. A ``word`` includes its leading
    ASCII whitespace, and whitespace at the end of a text is a separate unit; a ``line`` includes
    its line feed; a ``character`` is a code point. Each part is preceded by its sentinel. The
    format is ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of the split texts and
    ``psm`` for the rest. Other texts are ``plain``: they pass through with null part lengths.

    Sampling is based on the SHA-256 of ``<seed>:<id>``, so reruns and duplicate rows give the same
    output. Equal split points give an empty middle. Null text is treated as empty. Empty texts,
    texts containing a sentinel and rows with a null id stay plain. Long texts are not truncated,
    and empty input gives an empty result. Input columns are preserved unless an output column has
    the same name. No shuffle is required.
    """
    if unit not in _UNIT_STARTS:
        raise ValueError(f"the unit must be one of {', '.join(_UNIT_STARTS)}")
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percentages must lie between 0 and 100")
    ship_library(docs.sparkSession)

    @F.arrow_udf(from_arrow_schema(_SPLIT_POINTS_SCHEMA))
    def find_splits(
        texts: pa.Array, hashes_a: pa.Array, hashes_b: pa.Array
    ) -> pa.Array:
        split_hashes = np.stack(
            [hashes.fill_null(0).to_numpy() for hashes in (hashes_a, hashes_b)]
        )
        result = np.empty((len(_SPLIT_POINTS_SCHEMA), len(texts)), np.int64)
        offset = 0
        for batch in slice_by_bytes(texts):
            batch_slice = slice(offset, offset := offset + len(batch))
            result[:, batch_slice] = _cuts(batch, split_hashes[:, batch_slice], unit)
        return pa.StructArray.from_arrays(
            list(result), fields=list(_SPLIT_POINTS_SCHEMA)
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), column(id_column).cast("string")), 256)
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    is_ineligible = reduce(or_, map(text.contains, astuple(sentinels)), text == "")
    fim_form = F.when(form_hash % 100 < suffix_first_percent, "spm").otherwise("psm")
    form = F.when((sample_hash % 100 < percent) & ~is_ineligible, fim_form).otherwise(
        "plain"
    )

    temp_column = get_unused_column_name(docs)
    plan = F.struct(
        form.alias("form"), find_splits(text, split_hash_a, split_hash_b).alias("cuts")
    )
    form = column(temp_column)["form"]
    splits = column(temp_column)["cuts"]
    output_columns = {
        "output": _assemble_output(text, form, splits, sentinels),
        "form": form,
        "n_units": splits["n"],
        "prefix_chars": F.when(form != "plain", splits["prefix_chars"]),
        "middle_chars": F.when(form != "plain", splits["middle_chars"]),
    }
    return (
        docs.withColumn(temp_column, plan).withColumns(output_columns).drop(temp_column)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output and form of :func:`rearrange_for_infilling`."""
    tokens = vars(sentinels)

    def restore_part_order(order: tuple[str, ...]) -> Column:
        parts = {name: F.substring_index(output, tokens[name], -1) for name in order}
        for name, next_name in zip(order, order[1:]):
            parts[name] = F.substring_index(parts[name], tokens[next_name], 1)
        return F.concat(parts["prefix"], parts["middle"], parts["suffix"])

    cases = (
        F.when(form == name, restore_part_order(order))
        for name, order in _PART_ORDERS.items()
    )
    return F.coalesce(*cases, output)


def _assemble_output(
    text: Column, form: Column, splits: Column, sentinels: Sentinels
) -> Column:
    data = text.cast("binary")
    prefix_len, middle_len = (
        splits[name].cast("int") for name in ("prefix_bytes", "middle_bytes")
    )
    parts = {
        "prefix": F.substr(data, F.lit(1), prefix_len),
        "middle": F.substr(data, prefix_len + 1, middle_len),
        "suffix": F.substr(data, prefix_len + middle_len + 1),
    }

    def concat_parts(order: tuple[str, ...]) -> Column:
        segments = (
            F.concat(F.lit(vars(sentinels)[name].encode()), parts[name])
            for name in order
        )
        return F.concat(*segments).cast("string")

    cases = (
        F.when(form == name, concat_parts(order))
        for name, order in _PART_ORDERS.items()
    )
    return F.coalesce(*cases, text)


def _cuts(texts: pa.Array, split_hashes: np.ndarray, unit: str) -> list[np.ndarray]:
    """Compute the ``_SPLIT_POINTS_SCHEMA`` columns, using one Fenwick tree for the whole batch."""
    data, offsets = from_binary_array(texts, np.uint8)
    is_unit_start = _UNIT_STARTS[unit](data)
    is_unit_start[offsets[offsets < len(data)]] = True
    index = UnitIndex(is_unit_start, _starts_character(data))
    unit_offsets, char_offsets = index.before_bytes(offsets)
    counts = np.diff(unit_offsets)
    (middle_byte, middle_char), (suffix_byte, suffix_char) = (
        index.unit_starts(unit_offsets[:-1] + split)
        for split in np.sort(split_hashes % (counts + 1), axis=0)
    )
    return [
        counts,
        middle_byte - offsets[:-1],
        suffix_byte - middle_byte,
        middle_char - char_offsets[:-1],
        suffix_char - middle_char,
    ]
