"""Count greedy WordPiece tokens in linear time without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing only the length
of each list of failure pops.
"""

import base64
from collections import deque
from collections.abc import Iterable
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lower

from fraudmart.llm.batches import MEGABYTE, Words, apply_to_texts

# Limit the vocabulary size because the automaton is sent to every task.
MAX_VOCABULARY_BYTES = 8 * MEGABYTE
_ROOT, _DEAD = 0, -1


def read_pieces(path: str | PathLike) -> list[bytes]:
    """Read a vocabulary's pieces, with a leading space marking word-initial ones.

    Supports a ``.tiktoken`` rank file, a SentencePiece ``.model``, or a ``.txt`` file with one piece
    per line and a ``##`` prefix on continuation pieces.
    """
    path = Path(path)
    if path.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0]) for line in path.read_bytes().splitlines()
        ]
    if path.suffix == ".txt":
        lines = path.read_bytes().split()
        return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]
    if path.suffix == ".model":
        return _read_sentencepiece_pieces(path)
    raise ValueError(f"{path} is not a .tiktoken, .model or .txt vocabulary")


def _read_sentencepiece_pieces(path: Path) -> list[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(path))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        if not (model.is_control(i) or model.is_unknown(i))
    ]


class PieceCounter:
    """Token counter backed by a vocabulary trie with failure links.

    On a mismatch, greedy matching emits ``_pops[node]`` pieces and resumes at ``_fails[node]``, the
    node for the remaining suffix. Both are precomputed, so matching never backtracks.
    """

    def __init__(self, pieces: Iterable[bytes]):
        pieces = sorted(set(pieces) - {b""})
        if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"A vocabulary may have {MAX_VOCABULARY_BYTES} bytes at most"
            )
        children, terminal_nodes = _build_trie(pieces)
        self._edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self._fails = [_DEAD] * len(children)
        self._pops = [0] * len(children)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._fails[node], self._pops[node] = _ROOT, 1
                    continue
                fail_node = self._fails[parent]
                pops = self._pops[parent]
                while fail_node != _DEAD and byte not in children[fail_node]:
                    fail_node, pops = (
                        self._fails[fail_node],
                        pops + self._pops[fail_node],
                    )
                if fail_node != _DEAD:
                    self._fails[node], self._pops[node] = (
                        children[fail_node][byte],
                        pops,
                    )

    def pieces_in(self, word: bytes) -> int:
        """Return the word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        get_child = self._edges.get
        fails = self._fails
        pops = self._pops
        node, count = _ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, count = fails[node], count + pops[node]
                if node == _DEAD:
                    return 0
            node = child
        while node > _ROOT:
            node, count = fails[node], count + pops[node]
        return count if node == _ROOT else 0

    def counts(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        unique_words = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        piece_counts = np.fromiter(
            map(self.pieces_in, unique_words), np.int64, len(unique_words)
        )
        unknown_counts = words.total((piece_counts == 0).astype(np.int64))
        return pa.StructArray.from_arrays(
            [words.counts, words.total(piece_counts) + unknown_counts, unknown_counts],
            ["n_words", "n_tokens", "n_unknown"],
        )


def _build_trie(pieces: Iterable[bytes]) -> tuple[list[dict[int, int]], set[int]]:
    """Build a trie and return each node's byte-to-child mapping and the set of terminal nodes."""
    children, terminal_nodes = [{}], set()
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)
    return children, terminal_nodes


def count_tokens(
    text: Column | str, counter: PieceCounter, lower_case: bool = False
) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text.

    Words are split on ASCII whitespace and never truncated. A word that cannot be tokenized counts
    as one unknown token. Null or blank text returns all zeros. With a BPE vocabulary, greedy
    matching only approximates that tokenizer's own count. Rows are evaluated independently, so
    duplicate rows, empty tables and other columns need no special handling.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    normalized = lower(text) if lower_case else text
    return apply_to_texts(counter.counts, normalized, schema, 8 * MEGABYTE)
