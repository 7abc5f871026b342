"""A bidirectional LSTM that labels every block of a page (after Leonhardt, Anand and Khosla, 2020).

A block's input is the vector of its tag path, the mean of the vectors of its hashed words, and a
few measures of its shape. The path has two halves with vectors of their own: the names down to
the block's container, and those inside it. A form around an article thus differs from a form in
one. Reading the page in both directions gives each decision the context of the whole document. So
do the peaks of the page's path vectors, which tell at any distance whether some part of it is
marked as the article.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterflow.llm.arrays import hash_words, offsets_of
from meterflow.llm.html import lstm
from meterflow.llm.html.blocks import Block, Page
from meterflow.llm.html.examples import Example

_PATH_WIDTH = 8
_WORD_WIDTH = 4
_SHAPE_WIDTH = 8
_STATE_WIDTH = 24
_WORD_BUCKETS = 1 << 12
_DIRECTIONS = ("forward", "backward")
_PAGES_PER_BATCH = 32
_LEARNING_RATE = 0.02
# Vectors are pulled towards zero, so that only words and names that keep proving useful count.
_DECAYS = {"word": 1.0, "path": 0.03}
# The mean over a block's words includes this many blanks, so that a lone word decides little.
_BLANK_WORDS = 8


class _Pages(NamedTuple):
    """The inputs of some pages, with their blocks and their nodes end to end."""

    n_blocks: np.ndarray
    path_rows: np.ndarray
    path_lengths: np.ndarray
    node_ends: np.ndarray
    leaves: np.ndarray
    containers: np.ndarray
    word_rows: np.ndarray
    word_counts: np.ndarray
    word_weights: np.ndarray
    shapes: np.ndarray


class Labeller:
    """Tells main text from page furniture. Path names that training never saw count for nothing."""

    def __init__(self, examples: Sequence[Example], epochs: int, seed: int):
        """Train by Adam on the logistic loss."""
        random = np.random.default_rng(seed)
        names, _ = _hashed_names([example.page for example in examples])
        self._path_names = np.unique(names)
        n_seen = 4 * _PATH_WIDTH + _WORD_WIDTH + _SHAPE_WIDTH + _STATE_WIDTH
        initial = {
            "path": np.zeros((len(self._path_names) + 1, 2 * _PATH_WIDTH)),
            "word": np.zeros((_WORD_BUCKETS, _WORD_WIDTH)),
            **{
                name: random.normal(0, 0.15, (n_seen, 4 * _STATE_WIDTH))
                for name in _DIRECTIONS
            },
            "output": random.normal(0, 0.3, 2 * _STATE_WIDTH),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial.items()
        }
        self._fit(examples, epochs, random)

    def labels(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text."""
        encoded = self.encode(pages)
        is_main = (
            self._states(encoded, self._paths(encoded), {}) @ self.weights["output"] > 0
        )
        return np.split(is_main, offsets_of(encoded.n_blocks)[1:])[:-1]

    def encode(self, pages: Sequence[Page]) -> _Pages:
        """Turn blocks into rows of the two tables of vectors, and measure their shapes."""
        blocks = [block for page in pages for block in page.blocks]
        n_blocks = np.array([len(page.blocks) for page in pages], np.int64)
        names, path_lengths = _hashed_names(pages)
        nearest = self._path_names[:-1].searchsorted(names)
        n_nodes = [len(page.ends) for page in pages]
        roots = offsets_of(n_nodes)[:-1]
        ends = np.array([end for page in pages for end in page.ends]) + roots.repeat(
            n_nodes
        )
        places = np.array(
            [(one.node, one.container) for one in blocks], np.int64
        ).reshape(-1, 2)
        frames = np.repeat([page.frame() for page in pages], n_blocks)
        leaves, containers = np.maximum(places.T, frames) + roots.repeat(n_blocks)

        words, word_counts = hash_words(
            pa.array([block.text for block in blocks], pa.string())
        )
        measures = [_measures(block, page) for page in pages for block in page.blocks]
        shapes = np.column_stack(
            [np.reshape(measures, (-1, _SHAPE_WIDTH - 1)), word_counts]
        )
        shapes[:, -3:] = np.log1p(np.minimum(shapes[:, -3:], (4, 4, 80))) / (1, 1, 3)
        return _Pages(
            n_blocks,
            np.where(
                self._path_names[nearest] == names, nearest, len(self._path_names)
            ),
            path_lengths,
            ends,
            leaves,
            containers,
            (words % _WORD_BUCKETS).astype(np.int64),
            word_counts,
            1 / (word_counts[:, None] + _BLANK_WORDS),
            shapes,
        )

    def loss_and_slopes(self, pages: _Pages, labels: np.ndarray) -> tuple[float, dict]:
        """The mean loss over the blocks, and its gradient for each array of weights."""
        tapes = {direction: [] for direction in _DIRECTIONS}
        paths = self._paths(pages)
        states = self._states(pages, paths, tapes)
        output = self.weights["output"]
        logits = states @ output
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) / len(labels)
        slopes = {"output": errors @ states}
        input_slopes = 0
        for direction, own_output in zip(_DIRECTIONS, np.split(output, 2)):
            slopes[direction], own_slopes = lstm.differentiate(
                self.weights[direction], tapes[direction], np.outer(errors, own_output)
            )
            input_slopes += own_slopes
        cuts = np.cumsum([2 * _PATH_WIDTH, 2 * _PATH_WIDTH, _WORD_WIDTH])
        by_block, by_peak, by_word, _ = np.hsplit(input_slopes, cuts)
        is_peak = paths == _over_page(np.maximum, paths, pages)
        shares = is_peak / _over_page(np.add, is_peak.astype(int), pages)
        by_inside, by_around = np.hsplit(
            by_block + shares * _over_page(np.add, by_peak, pages), 2
        )
        n_nodes = len(pages.node_ends)
        by_path = _scattered(
            np.hstack([-by_inside, by_around]), pages.containers, n_nodes
        )
        by_path[pages.leaves, :_PATH_WIDTH] += by_inside
        # A node's names lie on the paths of all nodes up to its end.
        so_far = np.pad(by_path.cumsum(axis=0), ((1, 0), (0, 0)))
        for name, rows, lengths, by_owner in (
            (
                "path",
                pages.path_rows,
                pages.path_lengths,
                so_far[pages.node_ends] - so_far[:-1],
            ),
            ("word", pages.word_rows, pages.word_counts, by_word * pages.word_weights),
        ):
            slopes[name] = _scattered(
                by_owner.repeat(lengths, 0), rows, len(self.weights[name])
            )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), slopes

    def _paths(self, pages: _Pages) -> np.ndarray:
        """Each block's path vector: the half inside its container, then the half down to it."""
        own = _summed(self.weights["path"], pages.path_rows, pages.path_lengths)
        # A running sum gives every node's whole path: names count from their node up to its end.
        sums = np.cumsum(
            own - _scattered(own, pages.node_ends, len(own) + 1)[:-1], axis=0
        )
        inside = sums[pages.leaves, :_PATH_WIDTH] - sums[pages.containers, :_PATH_WIDTH]
        return np.hstack(
            [inside, sums[pages.containers, _PATH_WIDTH:]], dtype=own.dtype
        )

    def _states(
        self, pages: _Pages, paths: np.ndarray, tapes: dict[str, list]
    ) -> np.ndarray:
        words = _summed(self.weights["word"], pages.word_rows, pages.word_counts)
        peaks = _over_page(np.maximum, paths, pages)
        features = [paths, peaks, words * pages.word_weights, pages.shapes]
        inputs = np.hstack(features, dtype=paths.dtype)
        states = []
        for direction in _DIRECTIONS:
            steps = lstm.time_steps(pages.n_blocks, backward=direction == "backward")
            states.append(
                lstm.run(self.weights[direction], inputs, steps, tapes.get(direction))
            )
        return np.hstack(states)

    def _fit(
        self, examples: Sequence[Example], epochs: int, random: np.random.Generator
    ) -> None:
        # Pages of like length share a batch, since a batch takes as many steps as its longest.
        by_length = sorted(
            examples, key=lambda one: len(one.labels) * random.uniform(1, 1.5)
        )
        batches = []
        for start in range(0, len(by_length), _PAGES_PER_BATCH):
            pages, labels = zip(*by_length[start : start + _PAGES_PER_BATCH])
            batches.append(
                (self.encode(pages), np.concatenate(labels).astype(np.float32))
            )
        order = [
            number for _ in range(epochs) for number in random.permutation(len(batches))
        ]
        means = dict.fromkeys(self.weights, 0)
        squares = dict.fromkeys(self.weights, 0)
        for step, number in enumerate(order, start=1):
            rate = _LEARNING_RATE * min(1, 2.05 - 2 * step / len(order))
            correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, slope in self.loss_and_slopes(*batches[number])[1].items():
                means[name] = 0.9 * means[name] + 0.1 * slope
                squares[name] = 0.99 * squares[name] + 0.01 * slope * slope
                direction = correction * means[name] / (squares[name] ** 0.5 + 1e-7)
                self.weights[name] -= rate * direction
            for name, decay in _DECAYS.items():
                self.weights[name] *= 1 - rate * decay


def _measures(block: Block, page: Page) -> tuple[float, ...]:
    """A constant, the block's shape, and whether it lies outside all of the page's articles."""
    articles = page.containers["article"] or page.containers["main"]
    is_beyond = bool(articles) and not articles[0] <= block.container <= articles[-1]
    nesting = block.n_left > 0, block.n_left, block.n_entered
    return 1, is_beyond, block.link_share, block.text[-1] in ".!?", *nesting


def _hashed_names(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(
        pa.array([" ".join(names) for page in pages for names in page.names])
    )


def _over_page(combine: np.ufunc, values: np.ndarray, pages: _Pages) -> np.ndarray:
    """For each block, the values of all blocks of its page combined."""
    lengths = pages.n_blocks[pages.n_blocks > 0]
    return combine.reduceat(values, offsets_of(lengths)[:-1], axis=0).repeat(
        lengths, axis=0
    )


def _scattered(vectors: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Add each vector to its row of a new table."""
    return np.column_stack([np.bincount(rows, column, n_rows) for column in vectors.T])


def _summed(vectors: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of rows. No run is empty, as every node has a name and every block a word."""
    return np.add.reduceat(vectors.take(rows, axis=0), offsets_of(lengths)[:-1], axis=0)
