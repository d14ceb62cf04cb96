"""Write documents as token ids in binary record files, with an index for shuffled reads.

Record: length of the body (8 bytes), masked CRC-32 of those bytes (4), the
body, masked CRC-32 of the body (4); all little-endian. A body is a document's
ids, 2 bytes each for vocabularies below 65,536 entries and 4 otherwise.
Beside each ``.records`` file lies an ``.index`` with three 8-byte integers a
record: document id, offset of the record, number of ids.

Masking turns a checksum by 15 bits and adds a constant, so that a checksum
of data that itself holds checksums stays telling.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.tables import saved
from placetally.llm.token_counts import byte_symbols
from placetally.storage import job_dir

# Latin letters, then marks; an apostrophe may begin an ending like 's, which is another matter.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
KEPT_WORDS = 1_000_000  # words that a Python worker remembers, about 200 MB
BUFFER_BYTES = 4 << 20
NO_ID = -(2**63)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(body: bytes) -> bytes:
    size = struct.pack("<Q", len(body))
    return b"".join((size, struct.pack("<I", masked_crc(size)), body, struct.pack("<I", masked_crc(body))))


def read_record(file) -> bytes | None:
    """The next record's body, None at the end; ValueError if a checksum or the length is wrong."""
    head = file.read(12)
    if not head:
        return None
    size, check = struct.unpack("<QI", head)
    if masked_crc(head[:8]) != check:
        raise ValueError("damaged record length")
    body, end = file.read(size), file.read(4)
    if len(body) != size or struct.unpack("<I", end)[0] != masked_crc(body):
        raise ValueError("damaged record")
    return body


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; ``path`` may be a URI of any store that pyarrow knows."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WordIds(dict):
    """The ids of each piece of text between spaces as bytes, worked out when first asked for."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already run side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() < 1 << 16 else "<u4")
        self.code = {2: "H", 4: "I"}[self.kind.itemsize]
        self.symbols = dict(enumerate(byte_symbols()))

    def __missing__(self, piece: str) -> bytes:
        """This tokenizer lower-cases letters and parts them from marks, so Latin words go straight to its merges."""
        if len(self) > KEPT_WORDS:
            self.clear()
        if word := LATIN_WORD.fullmatch(piece):
            letters, marks = word[1].lower(), word[2]
            if letters == piece:
                symbols = piece.encode().decode("latin-1").translate(self.symbols)
                ids = array(self.code, [token.id for token in self.model.tokenize(symbols)]).tobytes()
            else:
                ids = self[letters] + self[marks]
        else:
            ids = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Spaces and line breaks end words in this tokenizer, so pieces between them are encoded apart."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), end it with ``end_id`` and write record files by ascending doc_id.

    A NULL text is an empty one: its record holds the end id alone. A NULL
    doc_id comes first. Repeated rows each get a record. An empty table writes
    no file. ``tokenizer_file`` must name a tokenizer whose words end at
    spaces, readable on every executor, as must ``folder``.

    Returns the manifest: one row per file with path, id_bytes, first_doc,
    records, n_tokens and start, the ids in all files before it. Every task
    attempt writes files of its own name, and only those of attempts that
    succeeded are in the manifest, so a lost executor leaves no double rows.
    """
    spark = docs.sparkSession
    folder = folder or f"{job_dir(spark, 'token_files')}/files"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_file)
        end = np.array([end_id], words.kind).tobytes()
        store, root = opened(folder)
        path = f"{root}/{uuid.uuid4().hex}"
        out, index, offset, tokens = None, [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{path}.records", buffer_size=BUFFER_BYTES)
                body = words.encode(text or "") + end
                index.append((doc_id, offset, len(body) // words.kind.itemsize))
                offset += out.write(framed(body))
                tokens += index[-1][2]
        if out is None:
            return
        out.close()
        with store.open_output_stream(f"{path}.index") as file:
            file.write(np.array(index, "<i8").tobytes())
        name = f"{folder}/{path.rpartition('/')[2]}"
        row = (name, words.kind.itemsize, index[0][0], len(index), tokens)
        yield pd.DataFrame([row], columns=["path", "id_bytes", "first_doc", "records", "n_tokens"])

    ordered = (
        docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    written = ordered.mapInPandas(write, "path string, id_bytes int, first_doc bigint, records bigint, n_tokens bigint")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return saved(written, "token_file_manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: doc_id, start (ids before the document), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian 4-byte integers. Records are
    read one at a time, and a damaged one fails the read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, id_bytes, start in zip(batch["path"], batch["id_bytes"], batch["start"], strict=True):
                store, name = opened(path)
                with store.open_input_stream(f"{name}.index") as file:
                    index = np.frombuffer(file.read(), "<i8").reshape(-1, 3)
                sums = np.empty(len(index), np.int64)
                with store.open_input_stream(f"{name}.records", buffer_size=BUFFER_BYTES) as file:
                    for i in range(len(index)):
                        ids = np.frombuffer(read_record(file), f"<u{id_bytes}")
                        if len(ids) != index[i, 2]:
                            raise ValueError("the index doesn't match its records")
                        sums[i] = zlib.crc32(ids.astype("<u4").tobytes())
                counts = index[:, 2]
                yield pd.DataFrame(
                    {"doc_id": index[:, 0], "start": start + np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": sums}
                )

    files = manifest.select("path", "id_bytes", "start").repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return files.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID))
    )
