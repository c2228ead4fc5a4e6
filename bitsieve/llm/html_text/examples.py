"""Automatically labelled ``(html, main_text)`` examples for training a main text extractor.

Crawled pages are labelled when their markup identifies the main content. Synthetic pages add the
layouts and non-semantic markup that such a sample lacks.
"""

from __future__ import annotations

import math
import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from bitsieve.llm.html_text.dom import Nodes
from bitsieve.llm.html_text.features import boilerplate_mask

# Maps each boilerplate section type to its semantic tag and common class names.
_BOILERPLATE_MARKUP = {
    "menu": ("nav", "menu main-nav navbar breadcrumbs pagination share-links"),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer copyright"),
    "sidebar": ("aside", "sidebar related-posts widget side-content"),
    "notice": ("", "cookie-notice consent alert popup"),
    "advert": ("", "ad advert sponsored-content promo"),
    "form": ("form", "newsletter search signup"),
    "comments": ("", "comments comment-list post-comments discussion"),
}
_SECTIONS_BEFORE_CONTENT = ("header", "menu", "notice", "advert", "form", "sidebar")
_SECTIONS_AFTER_CONTENT = (
    "menu",
    "advert",
    "comments",
    "sidebar",
    "form",
    "footer",
    "notice",
)


def labelled_by_landmarks(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 300,
    max_bytes: int = 100_000,
) -> DataFrame:
    """Sample up to ``max_pages`` pages and return those with a main landmark, labelled.

    Pages larger than ``max_bytes`` are skipped. The main text is the text inside ``article`` or
    ``main``, excluding elements marked as boilerplate.
    """

    @arrow_udf("string")
    def extract_landmark_text(htmls: pa.Array) -> pa.Array:
        nodes = Nodes(htmls.to_pylist())
        content_mask = (nodes.above(nodes.hinted("main")) > 0) & (
            nodes.above(boilerplate_mask(nodes)) == 0
        )
        return pa.array(nodes.joined(content_mask), pa.string())

    html_hash = xxhash64("html")
    stride = max(pages.count() // (2 * max_pages), 1)
    html_df = pages.select(col(html_col).alias("html"))
    candidates = html_df.where(
        (html_hash % stride == 0) & (octet_length("html") <= max_bytes)
    ).distinct()
    sample = candidates.orderBy(html_hash).limit(max_pages)
    return sample.withColumn("main_text", extract_landmark_text("html")).where(
        "main_text != ''"
    )


def labelled_layouts(
    spark: SparkSession, num_pages: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate pages of filler text in random layouts, with optional semantic tags and classes."""

    @arrow_udf("html string, main_text string")
    def generate_pages(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [_SyntheticPage(f"{seed}/{page_id}").page() for page_id in page_ids]
        )

    return (
        spark.range(num_pages)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )


class _SyntheticPage:
    """Builder for one random page. Words are random letters because the features ignore meaning."""

    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._uses_tags, self._uses_names = self._chance(0.5), self._chance(0.65)
        self._blocks = []

    def page(self) -> dict[str, str]:
        body = self._article()
        misleading_class = (
            "content-sidebar" if self._uses_tags and "<h1>" in body else "has-sidebar"
        )
        for wrapper_class in self._random.sample(
            ["", "content", misleading_class], self._number(1, 2)
        ):
            before, after = (
                "".join(self._furniture(kind) for kind in kinds if self._chance(0.3))
                for kinds in (_SECTIONS_BEFORE_CONTENT, _SECTIONS_AFTER_CONTENT)
            )
            body = before + body + after
            if self._chance(0.5):
                body = f'<div class="{wrapper_class if self._uses_names else ""}">{body}</div>'
        html = f"<html><body>{body}</body></html>" if self._chance(0.9) else body
        return {"html": html, "main_text": "\n\n".join(self._blocks)}

    def _article(self) -> str:
        parts = [f"<h1>{self._block(1, 15)}</h1>" if self._chance(0.8) else ""]
        if self._uses_tags and self._chance(0.2):
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self._number(1, 3)):
            section = "".join(self._passage() for _ in range(self._number(1, 8)))
            parts.append(
                f"<section>{section}</section>" if self._chance(0.2) else section
            )
        tag = (
            self._pick("article main")
            if self._uses_tags
            else self._pick("div div td span")
        )
        class_name = (
            self._pick("post entry-content story x") if self._uses_names else ""
        )
        return f'<{tag} class="{class_name}">{"".join(parts)}</{tag}>'

    def _passage(self) -> str:
        match self._pick(
            "p p p p p p p p div h2 blockquote list table furniture furniture"
        ):
            case "furniture":
                return self._furniture(
                    self._random.choice(_SECTIONS_AFTER_CONTENT), marked=True
                )
            case "h2":
                return f"<h2>{self._block(1, 10)}</h2>"
            case "list":
                return f"<ul>{self._several('li', lambda: self._block(1, 30))}</ul>"
            case "table":
                return f"<table><tr>{self._several('td', lambda: self._block(1, 8))}</tr></table>"
            case tag:
                return (
                    f"<{tag}>{self._block(1 if self._chance(0.2) else 12, 200)}</{tag}>"
                )

    def _furniture(self, kind: str, marked: bool = False) -> str:
        links = f"<ul>{self._several('li', lambda: f'<a href=x>{self._words(1, 5)}</a>')}</ul>"
        line = self._pick("{} <p>{}</p> <div>{}</div>").format(self._words(2, 40))
        heading = f"<h3>{self._words(1, 4)}</h3>"
        button = f"<button>{self._words(1, 2)}</button>"
        comment_tag = (
            self._pick("div p article") if self._uses_names or marked else "div"
        )
        parts = {
            "menu": [links],
            "header": [heading.replace("h3", self._pick("h1 div div")), line, links],
            "footer": [line, links],
            "sidebar": [links, heading, line],
            "notice": [line, button],
            "advert": [line, links],
            "form": [button, line],
            "comments": [
                self._several(comment_tag, lambda: heading + self._words(5, 150)),
                heading,
            ],
        }[kind]
        inner_html = parts[0] + "".join(part for part in parts[1:] if self._chance(0.5))
        semantic_tag, class_names = _BOILERPLATE_MARKUP[kind]
        if semantic_tag and self._uses_tags and self._chance(0.7):
            return f"<{semantic_tag}>{inner_html}</{semantic_tag}>"
        has_class = (
            marked or self._uses_names and (kind == "comments" or self._chance(0.9))
        )
        return f'<div class="{self._pick(class_names) if has_class else ""}">{inner_html}</div>'

    def _block(self, min_words: int, max_words: int) -> str:
        self._blocks.append(text := self._words(min_words, max_words))
        prefix, _, last_word = text.rpartition(" ")
        return f"{prefix} <a href=x>{last_word}</a>" if self._chance(0.2) else text

    def _several(self, tag: str, make_content) -> str:
        return "".join(
            f"<{tag}>{make_content()}</{tag}>" for _ in range(self._number(1, 5))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = (
            self._number(2, 10) for _ in range(self._number(min_words, max_words))
        )
        return " ".join(
            "".join(self._random.sample(string.ascii_lowercase, n)) for n in lengths
        )

    def _number(self, low: int, high: int) -> int:
        return int(math.exp(self._random.uniform(math.log(low), math.log(high + 1))))

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
