"""Merkle tree fingerprints of texts, using only built-in Spark functions.

A document hashes its sections, a section its paragraphs and a paragraph its sentences. Equal root
hashes mean equal texts, and an edit changes only the edited node and its ancestors. Every node is a
struct of ``hash`` (hex SHA-256), ``n_chars`` and, for non-leaf nodes, ``children``.

A paragraph is a line with its trailing line breaks. A section ends at a blank line, and also after
every paragraph whose hash starts with 0 to 3. This content-defined chunking also splits texts that
have no blank lines, at boundaries that are unaffected by edits elsewhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from rxfield.llm.columns import let, prefix_sums, text_or_empty

# Both patterns split losslessly: concatenating the matches reproduces the text.
_PARAGRAPH = r"[^\n]+[\r\n]*|[\r\n]+"
_SENTENCE = r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*"
_FIRST_HASH_INSIDE_SECTION = "4"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, Merkle ``tree`` and root hash as ``fingerprint``; no shuffle.

    Null and empty texts produce the same tree, with no sections. Ids are passed through unchanged.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.withColumn("fingerprint", col("tree.hash"))


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, treating null as an empty string."""
    lines = regexp_extract_all(text_or_empty(text), lit(_PARAGRAPH), 0)
    return _build_branch("document", let(lines, _build_sections))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct node hashes; 1 only for equal texts."""

    def dice_coefficient(hashes: Column) -> Column:
        n_shared = size(array_intersect(hashes[0], hashes[1]))
        return 2 * n_shared / (size(hashes[0]) + size(hashes[1]))

    return let(transform(array(tree, other), _distinct_hashes), dice_coefficient)


def changed_spans(tree: Column, other: Column) -> Column:
    """Return the ``start`` and ``end`` of each text span in ``tree`` with no match in ``other``.

    Only subtrees whose hashes differ are traversed. A span is the smallest node that differs: a
    sentence, or a higher node if its children were only reordered, duplicated or removed. Offsets
    are zero-based code points, and ends are exclusive.
    """

    def diff_nodes(left: Column, right: Column, levels: int) -> Column:
        if not levels:
            return transform(left, _node_span)

        def diff_children(children: Column) -> Column:
            left_nodes = children["mine"]
            right_nodes = children["others"]
            unmatched = struct(
                _exclude_matching_nodes(left_nodes, right_nodes).alias("ours"),
                _exclude_matching_nodes(right_nodes, left_nodes).alias("theirs"),
            )
            return let(unmatched, build_spans)

        def build_spans(unmatched: Column) -> Column:
            parent_starts = array_distinct(unmatched["ours"]["parent"])
            rearranged = let(
                parent_starts,
                lambda starts: F.filter(
                    left, lambda x: ~array_contains(starts, x["start"])
                ),
            )
            child_spans = diff_nodes(unmatched["ours"], unmatched["theirs"], levels - 1)
            return concat(transform(rearranged, _node_span), child_spans)

        children = struct(
            _positioned_children(left).alias("mine"),
            _positioned_children(right).alias("others"),
        )
        return let(children, diff_children)

    def diff_roots(roots: Column) -> Column:
        left = F.slice(roots, 1, 1)
        right = F.slice(roots, 2, 1)
        return array_sort(
            diff_nodes(
                _exclude_matching_nodes(left, right),
                _exclude_matching_nodes(right, left),
                levels=3,
            )
        )

    zero = lit(0).cast("long")
    return let(
        array(_positioned_node(tree, zero, zero), _positioned_node(other, zero, zero)),
        diff_roots,
    )


def _build_sections(lines: Column) -> Column:
    def group_paragraphs(paragraphs: Column) -> Column:
        def section_end(line: Column, i: Column) -> Column:
            precedes_blank = line.contains("\n\n") | line.contains("\n\r\n")
            is_hash_boundary = paragraphs[i]["hash"] < _FIRST_HASH_INSIDE_SECTION
            return when(
                precedes_blank | is_hash_boundary | (i == size(lines) - 1), i + 1
            )

        def build_section(ends: Column, i: Column) -> Column:
            prev_end = coalesce(get(ends, i - 1), lit(0))
            return _build_branch(
                "section", F.slice(paragraphs, prev_end + 1, ends[i] - prev_end)
            )

        return let(
            F.filter(transform(lines, section_end), lambda end: end.isNotNull()),
            lambda ends: transform(ends, lambda _, i: build_section(ends, i)),
        )

    return let(transform(lines, _build_paragraph), group_paragraphs)


def _build_paragraph(line: Column) -> Column:
    sentences = regexp_extract_all(line, lit(_SENTENCE), 0)
    return _build_branch("paragraph", transform(sentences, _build_leaf))


def _build_leaf(sentence: Column) -> Column:
    return struct(_node_hash("sentence", sentence), length(sentence).alias("n_chars"))


def _build_branch(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        return struct(
            _node_hash(level, concat_ws("", child_nodes["hash"])),
            aggregate(child_nodes["n_chars"], lit(0), lambda acc, x: acc + x).alias(
                "n_chars"
            ),
            child_nodes.alias("children"),
        )

    return let(children, build_node)


def _node_hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix, so a text made of hashes cannot collide with a branch."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _distinct_hashes(tree: Column) -> Column:
    sections = tree["children"]
    paragraphs = flatten(sections["children"])
    sentences = flatten(paragraphs["children"])
    level_hashes = (
        array(tree["hash"]),
        sections["hash"],
        paragraphs["hash"],
        sentences["hash"],
    )
    return array_distinct(concat(*level_hashes))


def _positioned_node(node: Column, start: Column, parent_start: Column) -> Column:
    return struct(
        node.alias("node"), start.alias("start"), parent_start.alias("parent")
    )


def _positioned_children(placed: Column) -> Column:
    """Return the children of positioned nodes, each with its own and its parent's start offset."""

    def expand_children(parent: Column) -> Column:
        children = parent["node"]["children"]
        start = parent["start"]
        return zip_with(
            children,
            prefix_sums(children["n_chars"]),
            lambda child, end: _positioned_node(
                child, start + end - child["n_chars"], start
            ),
        )

    return flatten(transform(placed, expand_children))


def _exclude_matching_nodes(placed: Column, other_nodes: Column) -> Column:
    return let(
        array_except(placed["node"]["hash"], other_nodes["node"]["hash"]),
        lambda hashes: F.filter(
            placed, lambda x: array_contains(hashes, x["node"]["hash"])
        ),
    )


def _node_span(placed: Column) -> Column:
    end = placed["start"] + placed["node"]["n_chars"]
    return struct(placed["start"].alias("start"), end.alias("end"))
