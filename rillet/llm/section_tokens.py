"""Token counts of a document's fields and sections, from one encoding of the whole.

Encoding each section on its own would cut tokens at section borders and count
too many.  Here the document is encoded once; each token's span in the text is
then matched with the spans of the sections, and a token that crosses a border
is allocated by a stated rule.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.vocabulary import Vocabulary

#: How a token across a border is allocated: to the section of its first byte,
#: to that of its last byte, or to each in proportion to its bytes there.
RULES = {"first": np.ceil, "last": np.floor, "share": np.asarray}

SECTION = pa.struct([("field", pa.string()), ("section", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("n_tokens", pa.float64())])


def tokens_before(edges: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens allocated to the text before each border; ``edges`` are the tokens' byte borders."""
    return RULES[rule](np.interp(borders, edges, np.arange(len(edges))))


def section_token_counts(docs: DataFrame, vocabulary: Vocabulary, fields: Sequence[str] = ("text",),
                         separator: str = "\n", rule: str = "first") -> DataFrame:
    """Per row of ``docs`` and section: ``doc_id, field, section, start, length, n_tokens``.

    A document is its ``fields`` joined by ``separator``, null fields left out;
    each field is cut into sections after every ``separator``.  ``start`` and
    ``length`` are in characters of the field, ``section`` counts from 0.  The
    separator between two fields belongs to the earlier one.  Sections cover
    the document, so their ``n_tokens`` add up to its token count.  An empty
    field has one section of length 0; a document of null fields has none.
    """
    sizes = vocabulary.byte_lengths()

    def count(texts: list[str | None]) -> list[tuple]:
        present = [(name, text) for name, text in zip(fields, texts) if text is not None]
        if not present:
            return []
        edges = np.concatenate(([0], np.cumsum(sizes[vocabulary.ids(separator.join(t for _, t in present))])))
        found, ends = [], []
        for name, text in present:
            start = 0
            pieces = text.split(separator)
            for i, piece in enumerate(pieces):
                last = i == len(pieces) - 1
                length = len(piece) + (0 if last else len(separator))
                found.append((name, i, start, length))
                ends.append(len(piece.encode("utf-8", "surrogatepass")) + len(separator.encode()))
                start += length
        borders = np.minimum(np.concatenate(([0], np.cumsum(ends))), edges[-1])
        return [(*place, float(n)) for place, n in zip(found, np.diff(tokens_before(edges, borders, rule)))]

    def attribute(*columns: pa.Array) -> pa.Array:
        rows = [count(texts) for texts in zip(*(c.to_pylist() for c in columns))]
        flat = [section for row in rows for section in row]
        parts = [pa.array([s[i] for s in flat], kind.type) for i, kind in enumerate(SECTION)]
        offsets = pa.array(np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, fields=list(SECTION)))

    kind = "array<struct<field: string, section: int, start: bigint, length: bigint, n_tokens: double>>"
    sections = F.arrow_udf(attribute, kind).asNondeterministic()(*fields)
    return docs.select("doc_id", F.inline(sections))
