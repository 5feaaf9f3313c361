"""Pre-aggregate word counts within each batch so that only distinct words are shuffled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.kernels.arrays import (
    Words,
    make_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    make_struct_array,
    sums,
)

TEXT_BATCH_BYTES = 8 << 20


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``(word, n)`` counts, using the empty string as the end-of-text marker."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2 * TEXT_BATCH_BYTES):
            words = Words.split(batch["text"][chunk])
            distinct_words = pa.concat_arrays(
                [words.distinct, pa.array([""], words.distinct.type)]
            )
            counts = np.append(np.bincount(words.indices), len(words.offsets) - 1)
            yield pa.record_batch({"word": distinct_words, "n": counts})


def lookup_frequent_words(texts: pa.Array, frequent_words: pa.Table) -> pa.Array:
    """Return each text's word count, the sum of ``log10(n + 1)`` over its frequent words, and its remaining rare words."""
    words = Words.split(texts)
    matched_counts = frequent_words["n"].take(
        pc.index_in(words.distinct, frequent_words["word"].combine_chunks())
    )
    counts = matched_counts.fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.indices]
    return make_struct_array(
        n_words=np.diff(words.offsets),
        log_counts=sums(np.log10(counts + 1)[words.indices], words.offsets),
        rare=make_list_array(
            words.distinct.take(words.indices[is_rare]),
            lengths_to_offsets(is_rare)[words.offsets],
        ),
    )
