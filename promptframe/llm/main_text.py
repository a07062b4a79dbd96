"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Blocks are labelled jointly as a sequence in page order, so a one-word paragraph inside an article
is kept while a long notice between two menus is dropped as boilerplate.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from importlib import resources
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from promptframe.llm.block_features import N_EDGE_TYPES, extract_block_features
from promptframe.llm.chunks import chunked_udf
from promptframe.llm.crf import LabelledSequence, ChainModel
from promptframe.llm.html_blocks import parse_page
from promptframe.llm.synthetic_pages import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"
MAX_SEQUENCES = 2_000
BLOCKS_PER_SEQUENCE = 128
L2_PENALTY = 1e-3
DEFAULT_TRAINING_PAGES = 3_000
DEFAULT_WEIGHTS_FILE = "main_text_weights.json"
WEIGHT_DECIMALS = 3
SEQUENCES_SCHEMA = "array<struct<features: array<array<string>>, edges: array<int>, labels: array<boolean>>>"


@dataclass(frozen=True)
class MainTextExtractor:
    """A trained model that classifies a page's blocks as main text or boilerplate."""

    model: ChainModel

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_chains: int = MAX_SEQUENCES
    ) -> "MainTextExtractor":
        """Train on ``(html, main_text)`` rows, with main text blocks separated by a blank line.

        Executors parse and label all pages and split them into sequences of at most 128 blocks.
        The model is fitted on the driver, on a deterministic sample of at most ``max_chains``
        sequences. Rows with a null in either column are ignored. Raises ``ValueError`` if no page
        contains any text.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(SEQUENCES_SCHEMA))

        def label_pages(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
            pairs = zip(pages.to_pylist(), main_texts.to_pylist(), strict=True)
            return pa.concat_arrays(
                [
                    pa.array([list(_build_labelled_sequences(*pair))], arrow_type)
                    for pair in pairs
                ]
            )

        sequences = F.arrow_udf(label_pages, SEQUENCES_SCHEMA).asNondeterministic()(
            "html", "main_text"
        )
        sample = (
            labelled_df.dropna(subset=["html", "main_text"])
            .select(sequences.alias("chains"))
            .select(F.inline("chains"))
            .withColumn("draw", F.xxhash64(*LabelledSequence._fields))
            .orderBy("draw")
            .limit(max_chains)
            .select(*LabelledSequence._fields)
            .collect()
        )
        if not sample:
            raise ValueError("There is no labelled page with any text")
        return cls(
            ChainModel.fit(
                [LabelledSequence(*row) for row in sample], N_EDGE_TYPES, L2_PENALTY
            )
        )

    @classmethod
    def stock(cls) -> "MainTextExtractor":
        """Load the bundled pretrained extractor, the JSON export of :meth:`train_stock`."""
        return cls.from_json(
            resources.files(__package__).joinpath(DEFAULT_WEIGHTS_FILE).read_text()
        )

    @classmethod
    def train_stock(cls, spark: SparkSession) -> "MainTextExtractor":
        """Train on synthetic pages. Prefer your own labelled pages when available."""
        return cls.train(
            generate_labelled_pages(spark, range(DEFAULT_TRAINING_PAGES)),
            max_chains=2 * DEFAULT_TRAINING_PAGES,
        )

    @classmethod
    def from_json(cls, json_str: str) -> "MainTextExtractor":
        """Deserialise an extractor from the output of :meth:`to_json`."""
        return cls(ChainModel(**json.loads(json_str)))

    def to_json(self) -> str:
        """Serialise the model's few hundred weights to a JSON string."""
        weights = {
            name: round(w, WEIGHT_DECIMALS) for name, w in self.model.weights.items()
        }
        transitions = np.round(self.model.transitions, WEIGHT_DECIMALS).tolist()
        return (
            json.dumps({"weights": weights, "transitions": transitions}, indent=1)
            + "\n"
        )

    def extract(self, html: Column | str) -> Column:
        """Return each page's main text blocks in page order, separated by a blank line.

        Character references are decoded, and whitespace and line breaks within a block collapse to
        a single space. Null or empty pages, and pages without main text, yield an empty string.
        Malformed markup is tolerated and long pages are not truncated. Pages are processed
        independently, so duplicate rows get the same text, other columns have no effect and empty
        input yields empty output.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            raw_pages = pages.cast(pa.binary()).fill_null(b"").to_pylist()
            texts = [
                self.main_text(raw_page.decode(errors="replace"))
                for raw_page in raw_pages
            ]
            return pa.array(texts, pa.string())

        return chunked_udf(extract_batch, "string")(html)

    def main_text(self, html: str) -> str:
        """Return the main text of one page."""
        page = parse_page(html)
        main_blocks = compress(
            page.blocks, self.model.decode(*extract_block_features(page))
        )
        return BLOCK_SEPARATOR.join(block.text for block in main_blocks)


def _build_labelled_sequences(html: str, main_text: str) -> Iterator[LabelledSequence]:
    """Label a page's blocks by aligning them with the blocks of its reference main text."""
    page = parse_page(html)
    target_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    alignment = SequenceMatcher(
        None, [block.text for block in page.blocks], target_blocks
    )
    labels = [False] * len(page.blocks)
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [True] * size
    features, edges = extract_block_features(page)
    for start in range(0, len(labels), BLOCKS_PER_SEQUENCE):
        span = slice(start, start + BLOCKS_PER_SEQUENCE)
        yield LabelledSequence(
            [sorted(names) for names in features[span]], edges[span], labels[span]
        )
