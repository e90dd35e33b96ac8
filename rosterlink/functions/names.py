"""Name tokenization and field tagging.

A *token* is one lowercased part of a name. A *term* is a token prefixed with its field tag, such
as ``l:okafor`` or ``f:ada``. Tagging lets a full name be stored as one sorted array of terms while
last names are only ever compared with last names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a name to an array of tokens that contain no spaces. Returns null for a null name.
Tokenizer = Callable[[Column], Column]

LAST_TAG = "l:"
FIRST_TAG = "f:"
SHARED_COLUMNS = {"last_shared": LAST_TAG, "first_shared": FIRST_TAG}


def exact_tokens(name: Column) -> Column:
    """Lowercase the name and split it on spaces, keeping duplicate and empty tokens."""
    return F.split(F.lower(name), " ")


def word_tokens(name: Column) -> Column:
    """Return the distinct, non-empty :func:`exact_tokens`."""
    return F.array_distinct(F.array_remove(exact_tokens(name), ""))


def build_name_terms(last_tokens: Column, first_tokens: Column) -> Column:
    """Return a name's sorted, distinct terms; an empty array, never null, if it has no tokens."""
    return F.sort_array(
        F.array_union(
            _tag_tokens(last_tokens, LAST_TAG), _tag_tokens(first_tokens, FIRST_TAG)
        )
    )


def build_terms_key(terms: Column) -> Column:
    """Join sorted terms into a key. Terms contain no spaces, so distinct sets never collide."""
    return F.array_join(terms, " ")


def count_shared_terms(key: Column) -> list[Column]:
    """Count a :func:`build_terms_key` key's terms by field: ``last_shared``, ``first_shared``."""
    padded_key = F.concat(F.lit(" "), key)

    def count_tag(tag: str) -> Column:
        collapsed_key = F.replace(padded_key, F.lit(f" {tag}"), F.lit(tag))
        return F.octet_length(padded_key) - F.octet_length(collapsed_key)

    return [count_tag(tag).alias(name) for name, tag in SHARED_COLUMNS.items()]


def swap_name_fields(terms: Column) -> Column:
    """Return the sorted terms with the last and first name tags swapped."""

    def swap_tag(term: Column) -> Column:
        other_tag = F.when(term.startswith(LAST_TAG), FIRST_TAG).otherwise(LAST_TAG)
        return F.overlay(term, other_tag, 1)

    return F.sort_array(F.transform(terms, swap_tag))


def _tag_tokens(tokens: Column, tag: str) -> Column:
    # Join and re-split to stay within codegen, which transform() does not support.
    tagged = F.split(F.concat(F.lit(tag), F.array_join(tokens, f" {tag}")), " ")
    return F.when(F.array_size(tokens) > 0, tagged).otherwise(F.array())
