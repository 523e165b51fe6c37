"""Tokenizers applied to distinct words: each word is tokenized once and looked up afterwards.

Tokenizers that split at white space give a text the tokens of its words in
turn, so a task needs a tokenizer only for words it has not met lately.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words remembered by a task; a full memory starts anew.
REMEMBERED = 500_000
WORD_START = "▁"
# What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
# Western European letters, then ASCII punctuation.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordMemory(dict):
    """What a tokenizer gives for each word, computed for the unknown words of a text block at once."""

    def __init__(self, compute: Callable[[list[bytes]], list]):
        super().__init__()
        self.compute = compute

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make sure that all words of ``texts`` are known."""
        words = set().union(*texts)
        if len(self) + len(words) > REMEMBERED:
            self.clear()
        unknown = list(words.difference(self))
        self.update(zip(unknown, self.compute(unknown), strict=True))


def id_memory(path: str) -> WordMemory:
    """Token ids of each word as little-endian 32-bit numbers, from a tokenizer file.

    The file must hold a byte-level model that lower-cases texts and splits them
    at white space and between letters and punctuation. Most words are letters
    with punctuation after them. Their lower-cased letters recur far more often
    than the words, and go to the model without being normalised and split again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    letter_model = Tokenizer(tokenizer.model)
    letter_model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    letters: dict[str, bytes] = {}
    others: dict[str, bytes] = {}

    def learn(model: Tokenizer, known: dict[str, bytes], parts: set[str]) -> None:
        if len(known) + len(parts) > REMEMBERED:
            known.clear()
        new = list(parts.difference(known))
        for part, encoded in zip(new, model.encode_batch_fast(new, add_special_tokens=False), strict=True):
            ids = encoded.ids
            known[part] = struct.pack(f"<{len(ids)}I", *ids)

    def compute(words: list[bytes]) -> list[bytes]:
        parts = []
        for word in map(bytes.decode, words):
            match = LETTERS_AND_MARKS.fullmatch(word)
            parts.append((match[1].lower(), match[2]) if match else ("", word))
        learn(letter_model, letters, {core for core, _ in parts})
        learn(tokenizer, others, {rest for _, rest in parts})
        return [letters[core] + others[rest] for core, rest in parts]
    return WordMemory(compute)


def unigram_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, read as a unigram vocabulary."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def piece_counter(pieces: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts the pieces of a text's best unigram segmentation.

    An Aho-Corasick automaton lists the vocabulary pieces that end at each
    character, longest first. Only the best score and its piece count are kept
    per position. Of equal scores the longest last piece wins, as in the
    unigram model of the ``tokenizers`` library. An unknown character counts
    one piece for each of its UTF-8 bytes.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    single = {piece for piece, _ in pieces if len(piece) == 1}
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(text: str) -> int:
        scores, counts = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        matches = automaton.iter(text)
        end, found = next(matches, (len(text), None))
        for at, char in enumerate(text):
            best, n = -np.inf, 0
            while end == at:
                length, score = found
                score += scores[at + 1 - length]
                if score > best:
                    best, n = score, counts[at + 1 - length] + 1
                end, found = next(matches, (len(text), None))
            if char not in single and scores[at] + unknown > best:
                best, n = scores[at] + unknown, counts[at] + len(char.encode())
            scores[at + 1], counts[at + 1] = best, n
        return counts[-1]
    return count


def count_memory(path: str) -> WordMemory:
    """Number of unigram pieces of each word, the word start included."""
    count = piece_counter(unigram_pieces(path))
    return WordMemory(lambda words: [count(WORD_START + w.decode()) for w in words])
