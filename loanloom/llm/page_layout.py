"""Select candidate article blocks from a page based on its HTML structure."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from loanloom.llm.html_blocks import HEADINGS, Block, Container, ArticleSignal

# A block is not considered prose below this length in characters, or above this link density.
SHORT_BLOCK_LENGTH = 70
MAX_PROSE_LINK_DENSITY = 0.5

_NO_HEADING = "h7"


def find_article_candidates(blocks: list[Block]) -> list[Block]:
    """Drop boilerplate and side articles, and mark the blocks in the headline's container."""
    blocks = _mark_side_articles_as_boilerplate(
        _attach_headline_to_article(_unmark_page_wrappers(blocks))
    )
    return [block for block in _mark_headline_container(blocks) if not block.furniture]


def _prose_length(block: Block) -> int:
    return (
        0
        if block.furniture or block.link_density > MAX_PROSE_LINK_DENSITY
        else len(block.text)
    )


def _unmark_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Furniture with the only headline and most of the prose is a frame, like a form around the page."""
    if any(
        _prose_length(block) and (block.tag == "h1" or block.mark >= ArticleSignal.MAIN)
        for block in blocks
    ):
        return blocks
    lengths = Counter(
        {
            block.furniture: 0
            for block in blocks
            if block.tag == "h1" and block.furniture
        }
    )
    for block in blocks:
        if (
            block.furniture in lengths
            and block.tag != "h1"
            and len(block.text) >= SHORT_BLOCK_LENGTH
        ):
            lengths[block.furniture] += _prose_length(block._replace(furniture=None))
    wrapper = max(lengths, key=lengths.get, default=None)
    if lengths[wrapper] <= sum(map(_prose_length, blocks)):
        return blocks
    return [
        block._replace(furniture=None) if block.furniture is wrapper else block
        for block in blocks
    ]


def _attach_headline_to_article(blocks: list[Block]) -> list[Block]:
    """Attach an orphan ``h1`` to the article directly after it, if that article starts without a heading."""
    for i, (block, next_block) in enumerate(zip(blocks, blocks[1:])):
        is_orphan_headline = (
            block.tag == "h1" and not block.article and _prose_length(block)
        )
        if is_orphan_headline and next_block.article and next_block.tag not in HEADINGS:
            headline = block._replace(
                mark=ArticleSignal.ARTICLE, article=next_block.article
            )
            return [*blocks[:i], headline, *blocks[i + 1 :]]
    return blocks


def _mark_side_articles_as_boilerplate(blocks: list[Block]) -> list[Block]:
    """Mark teasers and comments that use article markup as boilerplate.

    These have a lower-ranked heading than the main article, or only a linked heading while there is more prose
    outside all articles. An article that is both the first and the longest does not need a heading.
    """
    by_article: dict[Container | None, list[Block]] = defaultdict(list)
    for block in blocks:
        if not block.furniture:
            by_article[block.article].append(block)
    non_article_length = _body_length(by_article.pop(None, ()))
    lengths = {
        article: length
        for article, group in by_article.items()
        if (length := _body_length(group))
    }
    headings = {article: _top_heading(by_article[article]) for article in lengths}
    top_heading = min(headings.values(), default=_NO_HEADING)
    max_length = max(lengths.values(), default=0)

    def is_side_article(position: int, article: Container) -> bool:
        is_teaser = (
            headings[article] == _NO_HEADING and by_article[article][0].tag in HEADINGS
        )
        if is_teaser and lengths[article] < max(max_length, non_article_length / 2):
            return True
        return headings[article] > top_heading and (
            position > 0 or lengths[article] < max_length
        )

    side_articles = {
        article
        for position, article in enumerate(lengths)
        if is_side_article(position, article)
    }
    return [
        (
            block._replace(furniture=block.article)
            if block.article in side_articles
            else block
        )
        for block in blocks
    ]


def _body_length(blocks: Sequence[Block]) -> int:
    return sum(_prose_length(block) for block in blocks if block.tag not in HEADINGS)


def _top_heading(blocks: Sequence[Block]) -> str:
    """Return the top heading tag. Linked headings point elsewhere and are skipped, but ``h1`` often self-links."""
    tags = (block.tag for block in blocks if block.tag == "h1" or _prose_length(block))
    return min(HEADINGS.intersection(tags), default=_NO_HEADING)


def find_headline_index(blocks: Sequence[Block]) -> int | None:
    """Return the index of the first ``h1``, falling back to a sole ``h2`` if no paragraph precedes it."""
    prose = {i: block for i, block in enumerate(blocks) if _prose_length(block)}
    h1_indices, h2_indices = (
        [i for i, block in prose.items() if block.tag == tag] for tag in ("h1", "h2")
    )
    if h1_indices or len(h2_indices) != 1:
        return min(h1_indices, default=None)
    preceding_blocks = (block for i, block in prose.items() if i < h2_indices[0])
    return (
        None if any(block.tag == "p" for block in preceding_blocks) else h2_indices[0]
    )


def _mark_headline_container(blocks: list[Block]) -> list[Block]:
    """Mark the container that starts with the headline, unless most of the text is in another container."""
    start = find_headline_index(blocks)
    if start is None or blocks[start].home.start != start:
        return blocks
    end = blocks[start].home.end or len(blocks)
    other_lengths: Counter[Container] = Counter()
    for block in blocks[:start] + blocks[end:]:
        other_lengths[block.home] += _prose_length(block)
    container_length = sum(map(_prose_length, blocks[start + 1 : end]))
    if not other_lengths or container_length <= max(
        max(other_lengths.values()), other_lengths.total() / 3
    ):
        return blocks
    marked = [
        block._replace(mark=max(block.mark, ArticleSignal.BY_HEADLINE))
        for block in blocks[start:end]
    ]
    return blocks[:start] + marked + blocks[end:]
