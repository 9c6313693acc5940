"""A byte-level BPE tokenizer implemented as two state machines that consume one byte at a time.

`PreTokenizer` splits text into pieces that are encoded independently, and `BytePairEncoder` converts each piece to
tokens. Both buffer only what later bytes could still affect, so both have a finite number of states.
"""

import codecs
import json
import math
from collections.abc import Iterable
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

# End-of-text sentinel. This byte never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"
# Marker that the pre-tokenizer emits between pieces.
PIECE_BOUNDARY = b""

# Contraction suffixes that the byte-level regex splits into separate pieces.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# One representative of each character class that the regex groups into runs.
_LETTER = "a"
_DIGIT = "0"
_BLANK = "\t"
_OTHER = "!"

_ENCODING_CACHE_SIZE = 170_000


def _proper_prefixes(strings: Iterable[bytes]) -> set[bytes]:
    return {string[:length] for string in strings for length in range(len(string))}


class Split(NamedTuple):
    """The state of a `PreTokenizer`."""

    run: str = ""  # character class that would extend the current piece
    held: bytes = (
        b""  # buffered whitespace or contraction prefix; the next character determines its piece
    )
    unread: bytes = b""  # incomplete UTF-8 character or special token prefix


class PreTokenizer:
    """Emits the input bytes with `PIECE_BOUNDARY` between pieces, replacing special tokens with their ids."""

    def __init__(self, special_tokens: dict[bytes, int]) -> None:
        self._specials = special_tokens
        self._special_starts = _proper_prefixes(special_tokens)
        self._contraction_starts = _proper_prefixes(_CONTRACTIONS)
        if self._special_starts & special_tokens.keys():
            raise ValueError("No added token may be the beginning of another")

    def step(self, state: Split, byte: bytes) -> tuple[Split, list[bytes | int]]:
        """Consume one byte and return the next state and any emitted output."""
        run_class = state.run
        buffered = state.held
        unread = state.unread + byte
        output = []
        while unread and unread not in self._special_starts:
            if unread == END_OF_TEXT or unread in self._specials:
                return Split(), [
                    *output,
                    buffered,
                    PIECE_BOUNDARY,
                    self._specials.get(unread, PIECE_BOUNDARY),
                ]
            characters, _ = codecs.utf_8_decode(unread, "surrogateescape", False)
            if not characters:
                break
            character = characters[0].encode(errors="surrogateescape")
            run_class, buffered = self._read(run_class, buffered, character, output)
            unread = unread[len(character) :]
        return Split(run_class, buffered, unread), output

    @staticmethod
    def _class_of(character: bytes) -> str:
        """Classify a character using `tokenizers`, since its Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        text = character.decode(errors="replace")
        return next(
            (
                candidate
                for candidate in (_LETTER, _DIGIT, _BLANK)
                if len(split(candidate + text)) == 1
            ),
            _OTHER,
        )

    def _read(
        self, run_class: str, buffered: bytes, character: bytes, output: list
    ) -> tuple[str, bytes]:
        char_class = self._class_of(character)
        if buffered.startswith(b"'"):
            if buffered + character in self._contraction_starts:
                return "", buffered + character
            if buffered + character in _CONTRACTIONS:
                output += [buffered + character, PIECE_BOUNDARY]
                return "", b""
            output += [b"'", PIECE_BOUNDARY, buffered[1:]] if buffered[1:] else [b"'"]
            run_class = _LETTER if buffered[1:] else _OTHER
        elif buffered and char_class == _BLANK:
            output.append(buffered)
            return "", character
        elif buffered:
            # Split off the last character of a whitespace run. A plain space becomes the prefix of the next piece.
            output += [PIECE_BOUNDARY, buffered]
            run_class = char_class if buffered == b" " else ""
        if char_class != run_class:
            output.append(PIECE_BOUNDARY)
            if char_class == _BLANK or character == b"'":
                return "", character
        output.append(character)
        return char_class, b""


class BytePairEncoder:
    """Incremental, left-to-right byte-pair encoder.

    A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes
    (Berglund and van der Merwe, 2023). A string's encoding is therefore the encoding of a prefix plus one token.
    """

    def __init__(
        self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]
    ) -> None:
        self._ids = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._origins = {
            token_id: (-1, token_id, token_id) for token_id in self._ids.values()
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._ids
                and right in self._ids
                and self._stay_apart(ids[left], ids[right], rank)
            ):
                self._ids[left + right] = ids[left + right]
                self._origins[ids[left + right]] = (rank, ids[left], ids[right])
        self._lengths = {token_id: len(token) for token, token_id in self._ids.items()}
        self._token_starts = _proper_prefixes(self._ids)
        self._encodings: dict[bytes, tuple[int, ...]] = {}

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no higher-priority merge spans two adjacent tokens by undoing their merges, latest first."""
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Encode a short, complete piece as token ids."""
        tokens = self._encodings.get(piece, ())
        if not tokens:
            for start in range(len(piece)):
                if (last_token := self._ids.get(piece[start:])) is not None:
                    tokens = self.encode(piece[:start])
                    if not tokens or self._stay_apart(tokens[-1], last_token):
                        tokens = self._encodings[piece] = (*tokens, last_token)
                        break
        return tokens

    def settle(self, pending: bytes) -> tuple[tuple[int, ...], bytes]:
        """Return the leading tokens of an incomplete piece that later input cannot change, and the remaining bytes."""
        if len(self._encodings) > _ENCODING_CACHE_SIZE:
            self._encodings.clear()
        stable_tokens = self.encode(pending)
        for start in range(len(pending)):
            if pending[start:] in self._token_starts:
                prefix_tokens = self.encode(pending[:start])
                while stable_tokens != prefix_tokens[: len(stable_tokens)]:
                    stable_tokens = stable_tokens[:-1]
                if not stable_tokens:
                    return stable_tokens, pending
        return stable_tokens, pending[sum(map(self._lengths.get, stable_tokens)) :]


def parse_tokenizer(tokenizer_json: str) -> tuple[PreTokenizer, BytePairEncoder]:
    """Build the pre-tokenizer and encoder from tokenizer JSON. Raise `ValueError` unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled")

    # The vocabulary stores visible bytes as their Latin-1 characters and maps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    specials = {token["content"]: token["id"] for token in added_tokens}
    raw = {
        token: token.translate(byte_decoder).encode("latin-1")
        for token in model["vocab"].keys() - specials.keys()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    encoder = BytePairEncoder(
        {raw[token]: model["vocab"][token] for token in raw},
        [(raw[a], raw[b]) for a, b in pairs],
    )
    return (
        PreTokenizer({text.encode(): token_id for text, token_id in specials.items()}),
        encoder,
    )
