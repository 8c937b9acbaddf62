"""Element table operators: page HTML to one row per element, and selections.

``explode_elements`` is the only operator with Python in its hot path: one
``mapInArrow`` task tokenizes the pages of its partition with the helper in
``folioscope.functions.html``. Everything after it (class tests, descendant
tests, first-match picks) is built-in Spark over the element table.

Descendant tests use the preorder span: ``d`` descends from ``a`` when both
share a page and ``a.pos < d.pos <= a.last_pos``. Spans of one page nest, so
"``d`` has some matching ancestor" is the same as "the running maximum of
``last_pos`` over matching elements before ``d`` reaches ``d.pos``". That is
one window pass per page, sorted by ``pos``, instead of a join that pairs
every candidate with every possible ancestor.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioscope.functions import html as _html
from folioscope.functions.html import page_elements

# Ship the tokenizer to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("last_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
]

_ARROW_ELEMENT_TYPES = [
    pa.int32(), pa.int32(), pa.string(), pa.map_(pa.string(), pa.string()),
    pa.list_(pa.string()), pa.string(),
]


# Elements leave a task whenever pages with this many characters are read, so a
# task's memory follows its largest page and not the number of its pages.
CHARS_PER_BATCH = 1_000_000


def _tokenize_batches(id_cols: Sequence[str], html_col: str):
    names = [*id_cols, *[f.name for f in ELEMENT_FIELDS]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(c).type for c in id_cols] + _ARROW_ELEMENT_TYPES
            ids, htmls = [batch.column(c) for c in id_cols], batch.column(html_col)
            cols: list[list] = [[] for _ in names]
            chars = 0
            for row in range(batch.num_rows):
                html = htmls[row].as_py()
                records = page_elements(html)
                for col, values in zip(cols, ids):
                    col.extend([values[row].as_py()] * len(records))
                for col, values in zip(cols[len(ids):], zip(*records)):
                    col.extend(values)
                chars += len(html or "")
                if chars >= CHARS_PER_BATCH or row == batch.num_rows - 1:
                    del records  # not needed while the batch is on its way
                    arrays = [pa.array(col, type=t) for col, t in zip(cols, types)]
                    cols, chars = [[] for _ in names], 0
                    yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def explode_elements(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of every page, in document order.

    Output: ``id_col``, the ``carry`` columns, then ``pos, last_pos, tag,
    attrs, classes, text``. Null or empty HTML gives no rows. Only the id,
    carried and HTML columns cross into Python.
    """
    id_cols = [id_col, *carry]
    src = pages.select(*id_cols, html_col)
    schema = T.StructType([src.schema[c] for c in id_cols] + ELEMENT_FIELDS)
    return src.mapInArrow(_tokenize_batches(id_cols, html_col), schema)


def has_class(token: str, classes: str | Column = "classes") -> Column:
    """True when the class list holds ``token`` as a whole, case-sensitive token."""
    col = F.col(classes) if isinstance(classes, str) else classes
    return F.coalesce(F.array_contains(col, F.lit(token)), F.lit(False))


@dataclass(frozen=True)
class Step:
    """One selector step: tag, whole class token and attribute substring tests.

    Unset parts match anything. A sequence of steps reads like a descendant
    selector: each later step must descend from an element matching the
    chain before it.
    """

    tag: str | None = None
    class_token: str | None = None
    attr: str | None = None
    attr_contains: str | None = None

    def condition(self) -> Column:
        cond = F.lit(True)
        if self.tag is not None:
            cond = cond & (F.col("tag") == F.lit(self.tag.lower()))
        if self.class_token is not None:
            cond = cond & has_class(self.class_token)
        if self.attr is not None:
            value = F.try_element_at(F.col("attrs"), F.lit(self.attr))
            if self.attr_contains is None:
                cond = cond & value.isNotNull()
            else:
                cond = cond & F.coalesce(value.contains(F.lit(self.attr_contains)), F.lit(False))
        return cond


def select_elements(elements: DataFrame, *steps: Step, first: bool = False,
                    keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Elements matching a chain of steps (descendant combinator between steps).

    Each element appears once however many ancestors match. With
    ``first=True`` only the lowest ``pos`` per page is kept, as a
    first-match lookup does.
    """
    if not steps:
        raise ValueError("select_elements needs at least one step")
    conditions = [step.condition() for step in steps]
    any_step = conditions[0]
    for cond in conditions[1:]:
        any_step = any_step | cond
    # Rows matching no step can be neither a result nor an ancestor.
    df = elements.where(any_step) if len(steps) > 1 else elements
    before = (Window.partitionBy(*keys).orderBy("pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    matched = conditions[0]
    for level, cond in enumerate(conditions[1:]):
        flag = f"_chain{level}"
        reach = F.max(F.when(matched, F.col("last_pos"))).over(before)
        df = df.withColumn(flag, cond & F.coalesce(reach >= F.col("pos"), F.lit(False)))
        matched = F.col(flag)
    result = df.where(matched).select(*elements.columns)
    if first:
        rest = [c for c in elements.columns if c not in keys]
        result = (result.groupBy(*keys)
                  .agg(F.min_by(F.struct(*rest), F.col("pos")).alias("_e"))
                  .select(*keys, *[F.col(f"_e.{c}").alias(c) for c in rest]))
    return result
