"""A SentencePiece model compiled into a weighted finite-state transducer from text to piece ids.

Three transducers are composed. The normaliser applies the model's character map and normalises
whitespace. The lexicon is a trie that consumes a piece's characters, emits its id and returns to
the root. The byte fallback consumes an out-of-vocabulary character and emits its UTF-8 bytes.
Weights use the tropical semiring: they are summed along a path, the path with the lowest total is
chosen, and an infinite weight disables an arc.

For a unigram model, an arc's weight is the negated score of its piece. A BPE model's scores are
only merge ranks, so per-piece weights cannot reproduce it. However, a sequence is the BPE
segmentation if and only if every adjacent pair is the segmentation of its own text (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023). The state therefore tracks the previous piece,
and an arc has weight 1 if its piece may follow that one and infinity otherwise. These weights are
computed lazily.
"""

from collections import defaultdict
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from kickstand.llm import texts as T
from kickstand.llm.character_map import CharacterMap

_SPACE_MARK = "▁"
# Placeholder piece id for the start of a text, a fallback arc, or a non-terminal trie node.
_NO_PIECE = -1
# Outside the Unicode range, so no arc can match past the end of a text.
_END_SENTINEL = 0x110000
_MAX_KNOWN_PAIRS = 1_000_000
_MAX_RECENT_PAIRS = 10_000
# Vectorize across texts for this many characters. Too few texts are longer to benefit beyond that.
_LOCKSTEP_LIMIT = 255


class Transducer:
    """Tokenizer built by `compile_model`. `surfaces` maps each piece id to its decoded bytes."""

    def __init__(self, model: "ModelProto"):
        piece_types = model.SentencePiece
        charsmap = model.normalizer_spec.precompiled_charsmap
        self.character_map = CharacterMap(charsmap) if charsmap else None
        self.adds_prefix = model.normalizer_spec.add_dummy_prefix
        self.squeezes = model.normalizer_spec.remove_extra_whitespaces
        self.unknown_id = model.trainer_spec.unk_id
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = [b""] * len(model.pieces)
        piece_texts = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.UNKNOWN:
                surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
            elif piece.type == piece_types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self.byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.type == piece_types.NORMAL:
                # The normaliser emits plain spaces, so arcs match a space instead of the marker.
                piece_texts[piece_id] = piece.piece.replace(_SPACE_MARK, " ")
                surfaces[piece_id] = piece_texts[piece_id].encode()
        self.surfaces = pa.array(surfaces, pa.binary())
        self.trie = _build_trie(piece_texts)
        scores = {
            text: model.pieces[piece_id].score for piece_id, text in piece_texts.items()
        }
        self.weights = _ArcWeights(
            piece_texts, scores, model.trainer_spec.model_type == model.trainer_spec.BPE
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalise texts, using plain spaces in place of the model's whitespace marker."""
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = self.character_map.rewrite(texts)
        if self.squeezes:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self.squeezes:
            texts = pc.ascii_rtrim(texts, " ")
            is_empty = pc.equal(texts, "")
        prefixes = pc.if_else(is_empty, "", " " * self.adds_prefix)
        return pc.binary_join_element_wise(prefixes, texts, "")

    def shortest_paths(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids on the shortest path through each normalised text's lattice."""
        sizes = pc.utf8_length(texts).to_numpy()
        utf32_bytes = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        symbols = np.insert(
            np.frombuffer(utf32_bytes, np.int32), np.cumsum(sizes), _END_SENTINEL
        )
        bounds = T.sizes_to_bounds(sizes + 1)
        depths = np.minimum(
            T.concat_ranges(np.zeros_like(sizes), sizes + 1), _LOCKSTEP_LIMIT
        ).astype(np.uint8)
        backpointers, last_pieces = self._relax(*self._compose(symbols), depths)

        on_path = np.zeros(len(symbols), bool)
        states = bounds[1:] - 1
        while len(states := states[depths[states] > 0]):
            on_path[states] = True
            states = backpointers[states]
        # A fallback arc emits one id per UTF-8 byte of its character.
        fallback_states = np.flatnonzero(on_path & (last_pieces == _NO_PIECE))
        id_counts = on_path.astype(np.int8)
        fallback_chars = symbols[fallback_states - 1]
        id_counts[fallback_states] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], fallback_chars
        )
        ids = np.repeat(last_pieces, id_counts)
        fallback_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _NO_PIECE] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return T.to_list_array(ids, T.sizes_to_bounds(id_counts)[bounds])

    def _compose(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and piece ids of the lattice arcs. States are text positions."""
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.int64(0)
        needs_fallback = symbols != _END_SENTINEL
        arcs = []
        for depth, (keys, pieces) in enumerate(self.trie):
            child_nodes = pc.index_in(
                nodes * (_END_SENTINEL + 1) + symbols[starts + depth], keys
            )
            starts = starts[child_nodes.is_valid().to_numpy(zero_copy_only=False)]
            nodes = child_nodes.drop_null().to_numpy().astype(np.int64)
            matches = np.flatnonzero(pieces[nodes] != _NO_PIECE)
            arcs.append(
                (starts[matches], starts[matches] + depth + 1, pieces[nodes[matches]])
            )
        needs_fallback[arcs[0][0]] = False
        starts = np.flatnonzero(needs_fallback).astype(np.int32)
        arcs.append((starts, starts + 1, np.full_like(starts, _NO_PIECE)))
        return [np.concatenate(column) for column in zip(*arcs)]

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        depths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of the last arc on the shortest path to each position.

        The lattice is acyclic, so a single Viterbi pass in text order is sufficient. Keeping one
        path per position is enough because BPE has a unique segmentation for each prefix.
        """
        distance = np.where(depths == 0, 0, inf)
        backpointers = np.zeros(len(depths), np.int32)
        last_pieces = np.full(len(depths), _NO_PIECE, np.int32)
        arc_depths = depths[starts]
        split_points = np.cumsum(np.bincount(arc_depths, minlength=_LOCKSTEP_LIMIT))[
            :_LOCKSTEP_LIMIT
        ]
        *arcs_by_depth, remaining_arcs = np.split(
            np.argsort(arc_depths, kind="stable"), split_points
        )
        for arcs in filter(len, arcs_by_depth):
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            total = distance[start] + self.weights.of_all(last_pieces[start], piece)
            improved = np.flatnonzero(total < distance[end])
            end = end[improved]
            distance[end], backpointers[end], last_pieces[end] = (
                total[improved],
                start[improved],
                piece[improved],
            )

        get_weight = lru_cache(1 << 16)(self.weights.of_one)
        for arc in remaining_arcs[np.argsort(starts[remaining_arcs], kind="stable")]:
            start = starts.item(arc)
            end = ends.item(arc)
            piece = pieces.item(arc)
            total = distance.item(start) + get_weight(last_pieces.item(start), piece)
            if total < distance.item(end):
                distance[end], backpointers[end], last_pieces[end] = total, start, piece
        return backpointers, last_pieces


def _build_trie(piece_texts: dict[int, str]) -> list[tuple[pa.Array, np.ndarray]]:
    """Build a trie as per-depth arrays of (parent, character) keys and terminal piece ids."""
    nodes = defaultdict(dict)
    terminals = defaultdict(dict)
    for piece_id, text in piece_texts.items():
        node = 0
        for depth, character in enumerate(text):
            node = nodes[depth].setdefault(
                node * (_END_SENTINEL + 1) + ord(character), len(nodes[depth])
            )
        terminals[len(text) - 1][node] = piece_id
    return [
        (
            pa.array(list(keys)),
            np.int32(
                [terminals[depth].get(node_id, _NO_PIECE) for node_id in keys.values()]
            ),
        )
        for depth, keys in nodes.items()
    ]


class _ArcWeights:
    """Computes and caches arc weights, conditioned on the previous piece."""

    def __init__(
        self, piece_texts: dict[int, str], scores: dict[str, float], is_bpe: bool
    ):
        self.texts = piece_texts
        self.scores = scores
        self.merges = is_bpe
        self.fallback = 1 if is_bpe else 10 - min(scores.values())
        self.pairs = np.array([2**63 - 1])
        self.known = np.float32([inf])
        self.recent = {}

    def of_one(self, prev_piece: int, piece: int) -> float:
        if piece == _NO_PIECE:
            return self.fallback
        if not self.merges:
            return -self.scores[self.texts[piece]]
        pair = [
            self.texts[piece_id]
            for piece_id in (prev_piece, piece)
            if piece_id != _NO_PIECE
        ]
        return 1 if self._merged("".join(pair)) == pair else inf

    def of_all(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Apply `of_one` to a batch of arcs, caching each pair under a packed int64 key."""
        encoded_keys = pa.array(
            np.column_stack([pieces, prev_pieces]).view(np.int64).ravel()
        ).dictionary_encode()
        distinct_keys = encoded_keys.dictionary.to_numpy()
        cache_indices = np.searchsorted(self.pairs, distinct_keys)
        weights = self.known[cache_indices]
        misses = np.flatnonzero(self.pairs[cache_indices] != distinct_keys)
        unpacked = distinct_keys[misses, None].view(np.int32).tolist()
        for index, key, (piece, prev_piece) in zip(
            misses.tolist(), distinct_keys[misses].tolist(), unpacked
        ):
            if key not in self.recent:
                self.recent[key] = self.of_one(prev_piece, piece)
            weights[index] = self.recent[key]
        if len(self.recent) > _MAX_RECENT_PAIRS:
            self._file_recent()
        return weights[encoded_keys.indices.to_numpy()]

    def _file_recent(self) -> None:
        """Flush the recent pairs into the sorted cache, clearing the cache first if it is full.

        The last key is a sentinel greater than any real pair and is never evicted.
        """
        retained = slice(0 if len(self.pairs) < _MAX_KNOWN_PAIRS else -1, None)
        pairs = np.append(self.pairs[retained], list(self.recent))
        weights = np.append(
            self.known[retained], np.float32(list(self.recent.values()))
        )
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.known, self.recent = pairs[order], weights[order], {}

    def _merged(self, text: str) -> list[str]:
        """Apply all BPE merges to `text`, highest score first and leftmost on ties."""
        parts, get_score = list(text), self.scores.get
        merge_scores = [get_score(left + right, -inf) for left, right in pairwise(text)]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index > 0:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts


def compile_model(path: str | Path) -> Transducer:
    """Compile a `.model` file, raising ValueError if it uses unsupported features."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer_spec = model.trainer_spec
    piece_types = model.SentencePiece
    unsupported_features = {
        "an unknown type": trainer_spec.model_type
        not in (trainer_spec.BPE, trainer_spec.UNIGRAM),
        "no byte fallback": not trainer_spec.byte_fallback,
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "user-defined or unused pieces": any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ),
        "pieces that go on after a word": any(
            _SPACE_MARK in piece.piece.lstrip(_SPACE_MARK) for piece in model.pieces
        ),
    }
    if found := [
        feature for feature, present in unsupported_features.items() if present
    ]:
        raise ValueError(f"cannot compile a model with {' and '.join(found)}")
    return Transducer(model)
