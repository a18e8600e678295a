"""Chat transcripts as training examples, one for each assistant turn.

Prefix-target expansion: an assistant turn becomes an example whose context is every
turn before it and whose only trainable part is the reply's own text.  All examples of a
conversation are prefixes of one formatted transcript, so they are stored as that
transcript, in pieces, plus where each example's reply starts and ends.  The stored
size follows the conversations, not the square of their turns; ``prefix_examples``
turns them into examples, a row each, where they are read.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  Control strings inside roles and texts can't be mistaken for marks:
``<|`` is written as ``<\\|``, ``<\\|`` as ``<\\\\|`` and so on, which is undone on reading.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")
# Examples leave a task in batches of about this many characters.
_BATCH_CHARS = 4 << 20
_EXAMPLE = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                      ("reply_start", pa.int64()), ("reply_end", pa.int64())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64())])


def _spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _written_role(role: Column) -> Column:
    """A role on one line: back-slashes doubled and line breaks spelt."""
    return _escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def read_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted transcript."""
    for role, text in _TURN.findall(transcript):
        yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role)), _unescaped(text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, position, piece, start, reply_start, reply_end): transcripts in pieces.

    Rows go by turn, null turns first, then by role and text; repeated rows stay
    repeated turns.  Null roles and texts are empty.  ``start`` is where the piece begins
    in its transcript, in characters.  A piece with a ``reply_start`` ends an example:
    the transcript up to there is the context, and what follows up to ``reply_end`` is
    trainable.  Other columns are ignored, and an empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    before = F.concat(F.lit(START), _written_role(role), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), before.alias("before"),
                        _escaped(text).alias("shown"))
    piece = F.concat("before", "shown", F.lit(END + "\n"))
    so_far = F.sum(F.char_length(piece).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    reply = F.when(F.col("role") == "assistant", F.col("start") + F.char_length("before"))
    return (rows.select("conv_id", F.row_number().over(order).alias("position"), piece.alias("piece"),
                        (so_far - F.char_length(piece)).alias("start"), "role", "before", "shown")
            .select("conv_id", "position", "piece", "start", reply.alias("reply_start"),
                    (reply + F.char_length("shown")).alias("reply_end")))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples from pieces (conv_id, piece, start, reply_start, reply_end) in order; see ``prefix_examples``."""
    rows, size = [], 0
    conv, text, number, open_turns = None, "", 0, False

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _EXAMPLE, strict=True)], schema=_EXAMPLE)

    for batch in batches:
        for c, piece, start, reply_start, reply_end in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if start == 0:
                if open_turns:
                    rows.append((conv, None, text, None, None))
                    size += len(text)
                conv, text, number = c, "", 0
            text += piece
            open_turns = reply_start is None
            if not open_turns:
                number += 1
                rows.append((conv, number, text, reply_start, reply_end))
                size += len(text)
            if size > _BATCH_CHARS:
                yield table()
                rows, size = [], 0
    if open_turns:
        rows.append((conv, None, text, None, None))
    if rows:
        yield table()


def _in_order(formatted: DataFrame) -> DataFrame:
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "piece", "start", "reply_start", "reply_end")


def prefix_examples(formatted: DataFrame) -> DataFrame:
    """(conv_id, example, text, reply_start, reply_end): one row for each assistant turn.

    ``text`` is the transcript up to the end of that turn, and only the characters from ``reply_start`` up
    to ``reply_end`` are trainable.  A conversation that ends with other turns has one more row with its whole
    transcript, without number or reply, so that nothing is lost.  ``formatted`` comes from
    ``format_conversations``.  A task holds one transcript and a few megabytes of examples at a time.
    """
    return _in_order(formatted).mapInArrow(_examples, _spark_schema(_EXAMPLE))


def _digests(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, last, loss = None, None, None
    done = []

    def close() -> None:
        n, turns = 0, hashlib.sha256()
        for role, text in read_turns(last):
            n += 1
            turns.update(f"{role}\n{text}\n".encode())
        done.append((conv, n, turns.hexdigest(), loss[0], loss[1].hexdigest(), len(last), loss[2]))

    for batch in examples:
        for c, number, text, start, end in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if last is None or c != conv:
                if last is not None:
                    close()
                conv, loss = c, [0, hashlib.sha256(), 0]
            last = text
            if number is not None:
                reply = _unescaped(text[start:end])
                loss = [loss[0] + len(reply), loss[1], number]
                loss[1].update(reply.encode())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, r, strict=True)) for r in done], _DIGEST)
            done.clear()
    if last is not None:
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, r, strict=True)) for r in done], _DIGEST)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back: one row for each conversation.

    Turns come from its longest example, and trained texts from the replies of all of them.
    """
    return _in_order(formatted).mapInArrow(lambda pieces: _digests(_examples(pieces)), _spark_schema(_DIGEST))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the transcripts, and read back what they hold."""
    spark = turns.sparkSession
    path = f"{checkpoint_dir(spark)}/transcripts-{uuid.uuid4().hex}"
    format_conversations(turns).write.parquet(path)
    return conversation_digests(spark.read.parquet(path))
