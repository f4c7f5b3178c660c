"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from reelsift.llm.tokens.encoder import METASPACE, TokenizerSpec
from reelsift.schema import InvalidDataError

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the model protobuf. Only unigram and BPE models with word-start markers are supported."""
        try:
            model = _fields(content)
            pieces = [_parse_piece(_fields(entry)) for entry in model[1]]
            trainer, normalizer = (
                _fields(b"".join(model[field_number])) for field_number in (2, 3)
            )
        except (
            IndexError,
            KeyError,
            TypeError,
            ValueError,
            AttributeError,
            struct.error,
        ) as error:
            raise InvalidDataError("not a SentencePiece model") from error
        if not any(piece.kind == UNKNOWN for piece in pieces):
            raise InvalidDataError("not a SentencePiece model: it has no unknown piece")
        algorithm = _last_or_default(trainer[3], UNIGRAM)
        whitespace_as_suffix = _last_or_default(trainer[24], False)
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not _last_or_default(normalizer[5], True)
        ):
            raise InvalidDataError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(_last_or_default(trainer[35], False)),
            unknown_surface=_last_or_default(trainer[44], " ⁇ ".encode()).decode(),
            character_map=_last_or_default(normalizer[2], b""),
            adds_space=bool(_last_or_default(normalizer[3], True)),
            trims_spaces=bool(_last_or_default(normalizer[4], True)),
        )

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = self._splitter()
        metaspace_decoders = [
            decoders.Strip(METASPACE, left=int(self.adds_space)),
            decoders.Replace(METASPACE, " "),
        ]
        tokenizer.decoder = decoders.Sequence(
            [decoders.ByteFallback(), decoders.Fuse(), *metaspace_decoders]
        )
        return tokenizer

    def spec(self) -> TokenizerSpec:
        """Build the tokenizer spec. Per-word encoding requires that no piece or character map can span words."""
        texts = {piece.text for piece in self.pieces}
        spans_words = any(METASPACE in text.lstrip(METASPACE) for text in texts)
        preserves_spaces = METASPACE in texts and (
            self.adds_space or not self.trims_spaces
        )
        can_encode_by_word = (
            preserves_spaces and not spans_words and not self.character_map
        )
        return TokenizerSpec(
            self.tokenizer().to_str(),
            {" ": METASPACE} if can_encode_by_word else {},
            "",
            self.adds_space,
        )

    def _names(self) -> list[str]:
        """Return the vocabulary tokens in id order.

        Pieces that must never match input get a literal space, which cannot occur after metaspace replacement.
        """
        matchable_kinds = (NORMAL, USER_DEFINED, BYTE)
        tokens = [
            piece.text if piece.kind in matchable_kinds else f"{piece.text} "
            for piece in self.pieces
        ]
        tokens[self.ids_of(UNKNOWN)[0]] = self.unknown_surface
        return tokens

    def _unigram(self) -> models.Unigram:
        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)
        scores = [
            {NORMAL: piece.score, USER_DEFINED: 0.0}.get(piece.kind, min_score)
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores)),
            self.ids_of(UNKNOWN)[0],
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model. Any two pieces that concatenate to a third form a merge, ranked by its score."""
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        candidate_pairs = (
            (text[:i], text[i:]) for text in scores for i in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in scores and right in scores
        ]
        # On tied scores the leftmost merge applies first, so prefer the longer left piece.
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        return models.BPE(
            {token: piece_id for piece_id, token in enumerate(self._names())},
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.ids_of(USER_DEFINED)),
        )

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            extra_spaces_pattern = (
                rf"(?<![ {METASPACE}])[ {METASPACE}]++\z|\A +|(?<= ) +"
            )
            steps.append(normalizers.Replace(Regex(extra_spaces_pattern), ""))
        if self.adds_space:
            steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence(steps)

    def _splitter(self) -> pre_tokenizers.PreTokenizer:
        steps = [
            pre_tokenizers.Metaspace(METASPACE, prepend_scheme="never", split=False)
        ]
        symbols = sorted(
            (self.pieces[piece_id].text for piece_id in self.ids_of(USER_DEFINED)),
            key=len,
            reverse=True,
        )
        if symbols:
            steps.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, symbols))), "isolated"
                )
            )
        if self.byte_fallback and (symbols or self.algorithm == UNIGRAM):
            # Prevent literal text such as "<0x41>" from being tokenized as a byte piece.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        return pre_tokenizers.Sequence(steps)


def _parse_piece(fields: dict[int, list]) -> Piece:
    (score,) = struct.unpack("<f", _last_or_default(fields[2], bytes(4)))
    return Piece(fields[1][-1].decode(), score, _last_or_default(fields[3], NORMAL))


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            (value,) = struct.unpack_from(f"{size}s", message, position)
            position += size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
