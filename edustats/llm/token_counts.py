"""Token counts of documents under the best unigram segmentation.

The distinct pre-tokens of a block of texts are inserted in a trie. The best
score of a prefix is computed once for all words that share it, from the scores
of shorter prefixes, and each word's last node holds its number of tokens. A
document's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edustats.llm.pieces import Lattice, Pieces, blocks, groups, load_pieces, model_bytes


def terminal_counts(lattice: Lattice, pieces: Pieces) -> np.ndarray:
    """Number of tokens in the best segmentation of each distinct pre-token.

    Of equally good segmentations the one with fewer tokens counts.
    """
    best, tokens = np.zeros(lattice.nodes), np.zeros(lattice.nodes, np.int64)
    for part in lattice.level:
        node, start = lattice.node[part], lattice.start[part]
        at = groups(node)
        score = best[start] + pieces.score[lattice.piece[part]]
        top = np.maximum.reduceat(score, at)
        count = np.where(score >= np.repeat(top, np.diff(np.append(at, len(node)))), tokens[start] + 1, 2 ** 62)
        best[node[at]], tokens[node[at]] = top, np.minimum.reduceat(count, at)
    return tokens[lattice.terminal]


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", model_path: str | None = None) -> DataFrame:
    """Number of tokens of every row: (key, n_tokens); NULL and empty texts have none.

    One row for each input row, repeated rows included.
    """
    model = model_bytes(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            filled = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0)) > 0
            total = np.zeros(batch.num_rows, np.int64)
            for block in blocks(batch.column(1), pieces):
                each = np.append(0, np.cumsum(terminal_counts(block.lattice, pieces)[block.word]))
                total[block.rows] = each[block.first[1:]] - each[block.first[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(filled, total, 0))], names=[key, "n_tokens"])

    rows = docs.select(key, text)
    return rows.mapInArrow(count, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_tokens long")
