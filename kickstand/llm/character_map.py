"""SentencePiece normalization rules, such as NFKC, implemented as a deterministic transducer.

A model file stores the rules as a double-array trie over UTF-8 bytes (Aoe, "An efficient digital
search algorithm by using a double-array structure", 1989), followed by the replacement strings.
"""

import numpy as np
import pyarrow as pa

from kickstand.llm import texts as T

# Bit fields of a 32-bit trie unit. A unit that stores an output has a label outside the byte range.
_LABEL = 0x800000FF
_OUTPUT = 0x7FFFFFFF
_ENDS_RULE = 0x100
_FAR = 0x200
_OFFSET_SHIFT = 10
# Sentinel: this byte never occurs in UTF-8, so no rule can match past it.
_END_OF_TEXT = b"\xff"


class CharacterMap:
    """Double-array trie of normalization rules.

    The transition from a state on a byte is at index `state ^ byte`, and is valid if that unit's
    label equals the byte.
    """

    def __init__(self, precompiled_charsmap: bytes):
        trie_end = 4 + int.from_bytes(precompiled_charsmap[:4], "little")
        self.units = np.frombuffer(precompiled_charsmap[4:trie_end], "<u4").astype(
            np.int64
        )
        offsets = self.units >> _OFFSET_SHIFT << np.where(self.units & _FAR, 8, 0)
        self.targets = np.arange(len(self.units)) ^ offsets
        outputs = precompiled_charsmap[trie_end:].split(b"\0")
        output_offsets = T.sizes_to_bounds([len(output) + 1 for output in outputs])
        self.outputs = dict(zip(output_offsets.tolist(), outputs))

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the longest matching rule at each position, left to right; copy unmatched bytes."""
        rewritten = []
        for batch_slice in T.slice_by_size(texts):
            content = _END_OF_TEXT.join(
                [*texts[batch_slice].cast(pa.binary()).to_pylist(), b""]
            )
            rewritten += self._rewrite(content).split(_END_OF_TEXT)[:-1]
        return pa.array(rewritten, pa.string())

    def _rewrite(self, content: bytes) -> bytes:
        lengths, output_offsets = self._longest_rules(np.frombuffer(content, np.uint8))
        parts, last_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= last_end:
                parts += (
                    content[last_end:start],
                    self.outputs[output_offsets.item(start)],
                )
                last_end = start + lengths.item(start)
        return b"".join([*parts, content[last_end:]])

    def _longest_rules(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's byte length (0 if none) and output offset at each position."""
        lengths, output_offsets = np.zeros((2, len(symbols)), np.int32)
        starts = np.arange(len(symbols))
        states = self.targets[0]
        depth = 0
        while len(starts):
            next_bytes = symbols[starts + depth]
            transitions = states ^ next_bytes
            is_valid = (self.units[transitions] & _LABEL) == next_bytes
            starts = starts[is_valid]
            transitions = transitions[is_valid]
            depth = depth + 1
            states = self.targets[transitions]
            accepting = np.flatnonzero(self.units[transitions] & _ENDS_RULE)
            lengths[starts[accepting]] = depth
            output_offsets[starts[accepting]] = self.units[states[accepting]] & _OUTPUT
        return lengths, output_offsets
