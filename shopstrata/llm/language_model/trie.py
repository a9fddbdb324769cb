"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams are stored in reverse order: the predicted word, then the two preceding words. A single
traversal therefore visits both the bigram and the trigram that predict the same word.
"""

import uuid
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs

from shopstrata.llm.arrays import sizes_to_offsets, is_run_start
from shopstrata.llm.language_model.elias_fano import EliasFano, Quantised


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and word.

    `pointers` holds the start offset of each parent's children. `words` holds each child's word id
    offset by the last value before that range, so the whole level is one increasing sequence.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def build(
        cls, parents: np.ndarray, words: np.ndarray, parent_count: int
    ) -> "Level":
        """Encode a level from distinct nodes already sorted by parent and word."""
        deltas = np.where(is_run_start(parents), words + 1, np.diff(words, prepend=0))
        pointers = sizes_to_offsets(np.bincount(parents, minlength=parent_count))
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(sizes_to_offsets(deltas))
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if there is none.

        Consecutive duplicate pairs are looked up only once.
        """
        is_new_query = is_run_start(parents, words)
        parents = parents[is_new_query]
        words = words[is_new_query]
        is_new_context = is_run_start(parents)
        contexts = parents[is_new_context]
        context_idx = np.cumsum(is_new_context) - 1
        bases = self.words[self.pointers[contexts]]
        ends = self.pointers[contexts + 1]
        indices, is_match = self.words.successor(bases[context_idx] + words + 1)
        return np.where(is_match & (indices <= ends[context_idx]), indices - 1, -1)[
            np.cumsum(is_new_query) - 1
        ]


class Trie(NamedTuple):
    """The three trie levels, with their log10 probabilities and backoff weights."""

    roots: Level
    bigrams: Level
    trigrams: Level
    bigram_probabilities: Quantised
    backoffs: Quantised  # Backoff weight of each bigram as the context of the next word
    trigram_probabilities: (
        Quantised  # Stored minus the context's backoff, which is always applied
    )

    def save(self, uri: str) -> None:
        """Write the trie atomically so that task retries are safe."""
        sequences = [
            sequence for level in self[:3] for sequence in (level.pointers, level.words)
        ]
        arrays = [
            array for sequence in sequences for array in (sequence.low, sequence.high)
        ]
        arrays += [
            array for values in self[3:] for array in (values.codes, values.means)
        ]
        fs, path = _file_system(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for array in (
                np.array([len(arrays), *map(len, arrays)], np.uint64),
                *arrays,
            ):
                stream.write(array.tobytes())
        fs.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Load a saved trie. Local files are memory-mapped; remote files are read in full."""
        fs, path = _file_system(uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            data = np.frombuffer(source.read_buffer(), np.uint64)
        header_size = int(data[0]) + 1
        offsets = header_size + sizes_to_offsets(data[1:header_size].astype(np.int64))
        arrays = [data[start:end] for start, end in pairwise(offsets)]
        pairs = iter(zip(arrays[::2], arrays[1::2]))
        levels = [
            Level(EliasFano(*next(pairs)), EliasFano(*next(pairs))) for _ in range(3)
        ]
        return cls(*levels, *(Quantised(*pair) for pair in pairs))


class Nodes(NamedTuple):
    """A level's sorted distinct nodes, with the node index of each input path in `of_path`."""

    parents: np.ndarray
    words: np.ndarray
    of_path: np.ndarray

    @classmethod
    def below(cls, parents: np.ndarray, words: np.ndarray) -> "Nodes":
        """Build the distinct child nodes for the given (parent, word) pairs."""
        word_bits = int(words.max(initial=0)).bit_length()
        keys, node_indices = np.unique(
            parents << word_bits | words, return_inverse=True
        )
        return cls(keys >> word_bits, keys & 2**word_bits - 1, node_indices)


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(location, '/:@')}"
    )
