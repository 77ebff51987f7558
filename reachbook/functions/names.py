"""Normalization of person names for matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

_ANNOTATIONS = r'"[^"]*"|<[^>]*>|\([^)]*\)|\[[^\]]*\]|\bc/o\b.*'
_ACCENTS = r"\p{InCombiningDiacriticalMarks}"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def name_key(name: Column | str) -> Column:
    """Build a match key from a name's sorted, distinct tokens, or null if it has none.

    Ignores case, accents, punctuation, word order, quoted or bracketed annotations and c/o
    addresses: ``Doe, José "Pepe"`` and ``JOSE DOE`` both normalize to ``doe jose``.
    """

    @arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_upper(pc.utf8_normalize(names, "NFKD")))

    cleaned = regexp_replace(
        regexp_replace(normalize(name), _ACCENTS, ""), _ANNOTATIONS, " "
    )
    tokens = array_distinct(regexp_extract_all(cleaned, lit(_WORD), 0))
    return nullif(array_join(sort_array(tokens), " "), lit(""))
