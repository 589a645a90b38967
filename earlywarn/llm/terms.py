"""Word and stem features for text classification, in any language with whitespace-delimited words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earlywarn.llm.workers import lengths_to_offsets, segment_sums, concat_ranges

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Length normalization: term counts are divided by sqrt(word count + LENGTH_PIVOT), which keeps both very short
# and very long texts on the same scale as the rest.
LENGTH_PIVOT = 100

# Trimmed from both ends of each word. Words are also split on every non-alphanumeric ASCII character.
QUOTES_AND_DASHES = "«»‹›‘’‚“”„…–—¡¿"

_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class TermBatch:
    """Terms extracted from a batch of texts. A term is a whole word suffixed with ``$``, or a stem (word prefix)."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        validity_buffer, offsets_buffer, data_buffer = texts.buffers()
        normalized_buffer = pa.py_buffer(
            _SEPARATOR_TO_SPACE[np.frombuffer(data_buffer or b"", np.uint8)]
        )
        texts = pa.Array.from_buffers(
            texts.type,
            len(texts),
            [validity_buffer, offsets_buffer, normalized_buffer],
            offset=texts.offset,
        )
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = tokens.values.dictionary_encode()
        words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, QUOTES_AND_DASHES)).cast(
            pa.string()
        )

        self.occurrences = encoded.indices.to_numpy()
        self.offsets = tokens.offsets.to_numpy()
        self.scales = np.sqrt(LENGTH_PIVOT / (np.diff(self.offsets) + LENGTH_PIVOT))
        self.distinct_words = len(words)

        lengths = pc.utf8_length(words).to_numpy()
        word_ids = [np.flatnonzero(lengths >= length) for length in (1, *STEM_LENGTHS)]
        stems = [
            pc.utf8_slice_codeunits(words.take(ids), 0, length)
            for ids, length in zip(word_ids[1:], STEM_LENGTHS)
        ]
        self.names = pa.concat_arrays(
            [pc.binary_join_element_wise(words.take(word_ids[0]), "$", ""), *stems]
        )
        self.word_of_name = np.concatenate(word_ids)

    def weighed(self, vocabulary: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's normalized term counts with ``weights``."""
        word_ids, term_ids = self._known(vocabulary)
        word_weights = np.bincount(word_ids, weights[term_ids], self.distinct_words)
        return self.scales * segment_sums(word_weights[self.occurrences], self.offsets)

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized term counts as a sparse COO matrix (text, term, value). Duplicate entries are not summed."""
        word_ids, term_ids = self._known(vocabulary)
        terms_per_word = np.bincount(word_ids, minlength=self.distinct_words)
        terms_per_occurrence = terms_per_word[self.occurrences]
        text_ids = np.repeat(self._text_of_occurrence(), terms_per_occurrence)
        return (
            text_ids,
            term_ids[np.argsort(word_ids)][
                concat_ranges(
                    lengths_to_offsets(terms_per_word)[self.occurrences],
                    terms_per_occurrence,
                )
            ],
            self.scales[text_ids],
        )

    def tallies(
        self, text_weights_by_class: Sequence[np.ndarray]
    ) -> tuple[pa.Array, list[np.ndarray]]:
        """Return the distinct terms and their weighted frequencies per class. Each word counts once per text."""
        text_word_pairs = pc.unique(
            self._text_of_occurrence() * self.distinct_words + self.occurrences
        ).to_numpy()
        text_ids, word_ids = np.divmod(text_word_pairs, self.distinct_words)
        terms = self.names.dictionary_encode()
        word_counts = [
            np.bincount(word_ids, weights[text_ids], self.distinct_words)
            for weights in text_weights_by_class
        ]
        term_counts = [
            np.bincount(terms.indices.to_numpy(), counts[self.word_of_name])
            for counts in word_counts
        ]
        return terms.dictionary, [counts.astype(float) for counts in term_counts]

    def _known(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        term_ids = pc.index_in(self.names, vocabulary).fill_null(-1).to_numpy()
        return self.word_of_name[term_ids >= 0], term_ids[term_ids >= 0]

    def _text_of_occurrence(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.scales)), np.diff(self.offsets))
