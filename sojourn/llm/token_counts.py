"""Exact token counts for every prefix of a text, computed by dynamic programming.

Removing the last token from a BPE encoding leaves the encoding of the remaining text. Of the tokens
that end at a position, exactly one can therefore follow the encoding of the text before it, and the
count at that position is one more than the count where that token starts. One pass builds the
prefix count table, which is then used to look up totals, truncation points and budgets.
"""

import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import compress
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.automaton import START, MergeAutomaton, has_arc
from sojourn.llm.tables import select_texts
from sojourn.llm.tasks import Columns, rebatch_by_size, lists_of, map_batches
from sojourn.llm.vocabulary import CACHE_SUB_BATCH_BYTES, ChunkCache, Vocabulary

# Positions where truncating a text changes its pre-tokenization: after a run of whitespace, whose
# last space would attach to the next word, and inside 're, 've or 'll.
_UNSTABLE_END = r"[^\S\x1c-\x1f]{2,}|'[rvl]"

_IS_UTF8_START_BYTE = bytes(byte >> 6 != 0b10 for byte in range(256))


def _matcher(automaton: MergeAutomaton) -> ahocorasick.Automaton:
    """Build an Aho-Corasick matcher that yields each token's length, label and target state."""
    matcher = ahocorasick.Automaton()
    for token, arc in automaton.arcs.items():
        matcher.add_word(token, (len(token), arc.label, arc.target))
    matcher.make_automaton()
    return matcher


class PrefixCounter:
    """Computes prefix token counts for batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = vocabulary.tokenizer
        uses_regex = getattr(tokenizer.pre_tokenizer, "use_regex", False)
        if tokenizer.normalizer or tokenizer.model.end_of_word_suffix or not uses_regex:
            raise ValueError(
                "prefix counts need a byte-level tokenizer that keeps the text as is"
            )
        self._splitter = splitter = vocabulary.splitter
        self._matcher = _matcher(MergeAutomaton(vocabulary.definition["model"]))
        self._specials = {
            token_id: text for text, token_id in splitter.special_ids.items()
        }
        self._unstable = re.compile(
            f"(?P<special>{splitter.special.pattern})|{_UNSTABLE_END}"
        )
        self._memo = ChunkCache("h")

    def tables(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return token counts for each text's first 1, 2, ... characters, and the table offsets."""
        deltas, offsets = self._memo.apply(texts, partial(map, self._chunk_steps))
        return [
            part.cumsum(dtype=np.int32) for part in np.split(deltas, offsets[1:-1])
        ], offsets

    def _byte_counts(self, text: str) -> tuple[list[int], list[int]]:
        """Return the token counts after 0, 1, ... bytes, and the byte offset of each word.

        The counts assume that each prefix has the same word boundaries as the full text.
        """
        counts, word_starts = [0], []
        for word in self._splitter.words(text):
            word_starts.append(len(counts) - 1)
            if isinstance(word, int):
                counts += [counts[-1] + 1] * len(self._specials[word].encode())
                continue
            states, n_filled = [START], 0
            for end_index, (length, label, target) in self._matcher.iter(word):
                if end_index == n_filled and has_arc(states[-length], label):
                    counts.append(counts[-length] + 1)
                    states.append(target)
                    n_filled += 1
        return counts, word_starts

    def _unstable_ends(self, chunk: str) -> Iterator[int]:
        """Yield the lengths of prefixes that pre-tokenize differently from the full chunk."""
        for match in self._unstable.finditer(chunk):
            yield from (
                range(match.start() + 1, match.end())
                if match["special"]
                else [match.end()]
            )

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return each character's token count delta, packed as int16. Deltas may be negative."""
        counts_by_byte, word_starts = self._byte_counts(chunk)
        data = chunk.encode()
        is_char_boundary = data.translate(_IS_UTF8_START_BYTE) + b"\1"
        counts = list(compress(counts_by_byte, is_char_boundary))
        if self._unstable.search(chunk):
            offsets = list(compress(range(len(counts_by_byte)), is_char_boundary))
            for end in self._unstable_ends(chunk):
                # Only the last two words can split differently.
                tail_start = word_starts[
                    max(0, bisect_left(word_starts, offsets[end]) - 2)
                ]
                tail_counts, _ = self._byte_counts(
                    data[tail_start : offsets[end]].decode()
                )
                counts[end] = counts_by_byte[tail_start] + tail_counts[-1]
        return struct.pack(f"{len(chunk)}h", *map(sub, counts[1:], counts))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, *, keep_table: bool = False
) -> DataFrame:
    """Count each text's tokens and find its longest prefix within a limit, without a shuffle.

    A null or empty text has no tokens. A special token's string counts as that token. Rows are
    independent, so null and duplicate ids pass through; other columns are ignored. Long texts are
    never split across tasks: one task holds the count at every character.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        tokenizer_path: Path to a byte-level BPE ``tokenizers`` file without a normaliser.
        limit: Token budget per text.
        keep_table: Whether to add ``prefix_counts``, the token counts of the first 1, 2, ...
            characters, for use with ``tokens_in_prefix`` and ``characters_within``.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and
        ``n_chars_within``, the length of the longest prefix with at most ``limit`` tokens.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(Vocabulary(tokenizer_path))
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tables, offsets = counter.value.tables(batch["text"])
        totals = np.array([table[-1] if len(table) else 0 for table in tables])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": totals,
            "over_limit": totals > limit,
            "n_chars_within": [
                np.flatnonzero(t <= limit).max(initial=-1) + 1 for t in tables
            ],
            "prefix_counts": (
                lists_of(offsets, np.concatenate(tables)) if keep_table else None
            ),
        }

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_chars_within long"
    prefix_field = ", prefix_counts array<int>" if keep_table else ""
    return map_batches(
        select_texts(docs),
        count_batch,
        schema + prefix_field,
        rebatch_by_size("text", CACHE_SUB_BATCH_BYTES),
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` characters."""
    length = F.least(F.lit(n_chars), F.size(prefix_counts))
    return F.coalesce(F.get(prefix_counts, length - 1), F.lit(0))


def characters_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the budget.
    """
    valid_lengths = F.transform(
        prefix_counts, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))
