"""A wavelet tree that compresses a sequence to near its entropy and supports rank queries."""

import numpy as np

from barloom.llm.words import counts_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self._masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
        self.size = len(bits)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        lower_bits = self._words.take(word_indices) & self._masks.take(positions & 63)
        return self._ones_before.take(word_indices) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A wavelet tree that splits nodes at the weighted median, so frequent symbols use fewer bits.

    A node's id is the first symbol of its right subtree. Its left and right edges have ids
    ``2 * node`` and ``2 * node + 1``. All node bits are stored in one bit vector, in level order.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        """Build the tree for symbols in ``[0, alphabet)``; ``alphabet`` must be at least 2."""
        cum_counts = counts_to_offsets(np.bincount(symbols, minlength=alphabet))

        def find_split_points(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            median = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            return median.clip(low + 1, high - 1).astype(symbols.dtype)

        self._children = np.zeros(2 * alphabet, np.intp)
        self._shifts = np.zeros(2 * alphabet, np.intp)
        self._depths = np.zeros(alphabet, np.uint16)
        low, high = np.array([0]), np.array([alphabet])
        nodes = find_split_points(low, high)
        self._root = int(nodes[0])
        levels, bits_before, ones_before = [], 0, 0
        while len(nodes):
            sizes = cum_counts[high] - cum_counts[low]
            is_right = symbols >= np.repeat(nodes, sizes)
            levels.append(is_right)
            starts = bits_before + counts_to_offsets(sizes)
            ones = ones_before + counts_to_offsets(cum_counts[high] - cum_counts[nodes])
            bits_before, ones_before = starts[-1], ones[-1]

            edges = np.concatenate([2 * nodes, 2 * nodes + 1])
            low, high = np.concatenate([low, nodes]), np.concatenate([nodes, high])
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            targets = np.where(
                is_internal,
                bits_before + counts_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            self._shifts[edges] = targets - np.concatenate(
                [(starts - ones)[:-1], ones[:-1]]
            )
            self._depths[low[~is_internal]] = len(levels)

            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
            symbols, low, high = (
                symbols[np.repeat(is_internal, sizes)],
                low[is_internal],
                high[is_internal],
            )
            nodes = find_split_points(low, high)
            self._children[edges[is_internal]] = nodes
        self.bits = BitVector(np.concatenate(levels))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank at its positions, plus the total count of smaller symbols.

        ``positions`` has one column per symbol.
        """
        depths = self._depths.take(symbols)
        # Sort by depth so that symbols not yet at a leaf always form a suffix of the arrays.
        order = np.argsort(depths, kind="stable")
        symbols = symbols.take(order)
        positions = positions.take(order, axis=1)
        nodes = np.full(len(symbols), self._root)
        for num_done in np.cumsum(np.bincount(depths))[:-1]:
            node = nodes[num_done:]
            position = positions[:, num_done:]
            is_right = symbols[num_done:] >= node
            edges = 2 * node + is_right
            ones = self.bits.rank(position)
            np.add(
                np.where(is_right, ones, position - ones),
                self._shifts.take(edges),
                out=position,
            )
            node[:] = self._children.take(edges)
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks
