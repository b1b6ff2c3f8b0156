"""Extract links from possibly malformed HTML.

A single regex pass skips comments, scripts and other tags, so only real anchors are matched.
Possessive quantifiers keep the runtime linear in the page size and avoid stack growth.

When an anchor overlaps block-level tags, its content depends on which blocks are open. These are
tracked as a stack, encoded as a string of tag names, innermost first, such as `li ul div `. No DOM
is built, other elements are not tracked, and anchors never nest.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from gavelworks.functions.binding import let, named_struct, exclusive_scan
from gavelworks.functions.text import trim

# Elements whose content is text, not markup.
_RAW_TEXT_TAGS = [
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
]

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+(?:>|\z)"
_MARKUP = "<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            *(
                rf"{name}{_NAME_END}.*?(?:</{name}{_NAME_END}{_TAG_REST}|\z)"
                for name in _RAW_TEXT_TAGS
            ),
            rf"/?[a-z]{_TAG_REST}",
            r"[!?/][^>]*+(?:>|\z)",
        ]
    )
)

# Structural elements: table parts and other block-level tags.
_CELL_TAGS = "caption|td|th"
_ROW_TAGS = "tbody|tfoot|thead|tr"
_BLOCK_TAGS = """address article aside blockquote center dd details div dl dt fieldset figcaption figure
footer form h[1-6] header hr li main menu nav ol p pre section summary table ul""".split()
_STRUCTURAL_TAG = rf"</?(?:{_CELL_TAGS}|{_ROW_TAGS}|{'|'.join(_BLOCK_TAGS)}){_NAME_END}"

# An anchor extends to the next opening or closing anchor tag.
_ANCHOR_TAG = rf"</?a{_NAME_END}"
_ANCHOR = rf"<a{_NAME_END}{_TAG_REST}(?:[^<]++|(?!{_ANCHOR_TAG})(?:{_MARKUP}|<))*+"
_TAG_OR_INLINE_CONTENT = (
    rf"{_STRUCTURAL_TAG}{_TAG_REST}|(?:[^<]++|(?!{_STRUCTURAL_TAG})(?:{_MARKUP}|<))++"
)
# Tag name, including an end tag's slash. All headings map to `h`, since any one closes any other.
_TAG_NAME = rf"(?={_STRUCTURAL_TAG})<(/?[a-z]++)"

# Matches the blocks that a tag closes, given `<tag>:<open blocks>`. The first matching alternative
# applies. A tag with no matching rule, such as an unmatched end tag, closes nothing.
_CLOSED_BLOCKS_PATTERN = r"\A(?:{})".format(
    "|".join(
        [
            rf"(?:{_CELL_TAGS}|/?(?:{_ROW_TAGS})):(?:(?!table )\w++ )*+(?=table )",
            rf"table:(?:(?!(?:table|{_CELL_TAGS}) )\w++ )*+table ",
            r"li:(?:(?:a|address|div|p) )*+li ",
            r"d[dt]:(?:(?:a|address|div|p) )*+d[dt] ",
            r"h:(?:(?:a )?p )?h ",
            r"/li:(?:(?!(?:li|ol|table|ul) )\w++ )*+li ",
            r"/(?!li:)(\w++):(?:(?!\1 |table )\w++ )*+\1 ",
            rf"(?!(?:{_CELL_TAGS}|{_ROW_TAGS}):)\w++:(?:a )?p ",
            r"[^:]*+:",
        ]
    )
)
# Matches if a tag opens a block. Same input format, after the closed blocks have been popped.
_OPENS_BLOCK_PATTERN = (
    rf"\A(?:(?:{_CELL_TAGS}):table |(?!(?:{_CELL_TAGS}|{_ROW_TAGS}|hr):)\w++:)"
)

_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href[\s/=>])[^\s/=>]++\s*+(?:{_ATTRIBUTE_VALUE})?+"
_HREF = (
    rf"""(?i)\A<a(?:{_OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+["']?+"""
    r"""((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)

# Legacy entity names are valid without a semicolon. They are also the most common, so they go first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_ENTITIES = {f"&{name};": html5[name] for name in _LEGACY_ENTITY_NAMES} | {
    f"&{name}": character for name, character in html5.items()
}

# Entity forms in priority order: named, numeric, legacy. The first one that decodes is used.
_ENTITY_PATTERNS = [
    r"\A&[a-zA-Z0-9]+;",
    r"\A&#(?:\d+|[xX]\p{XDigit}+);?",
    rf"\A&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})",
]


def links(page: Column) -> Column:
    """Extract the decoded `href` and trimmed `link_text` of every `a` element, in document order.

    As in a browser, an anchor that is still open at the end of its block continues as a new link
    in each following block that has text, but never beyond its table cell.
    """
    anchor_or_tag = f"(?is)(?=<)(?:({_ANCHOR}|{_STRUCTURAL_TAG}{_TAG_REST})|{_MARKUP})"

    def is_anchor(fragment: Column) -> Column:
        return fragment.rlike(rf"(?i)\A<a{_NAME_END}")

    def spans_blocks(fragment: Column) -> Column:
        return fragment.rlike(rf"(?is)\A<a{_NAME_END}.*?{_STRUCTURAL_TAG}")

    def build_link_structs(decoded: Column) -> Column:
        candidates = transform(
            decoded, lambda text: named_struct(href=decoded[0], link_text=trim(text))
        )
        return F.filter(
            candidates,
            lambda link, index: (index == 1) | (index > 1) & (link["link_text"] != ""),
        )

    def extract_links(fragments: Column, blocks: Column) -> Column:
        def parse_anchor(anchor: Column, index: Column) -> Column:
            href = _escape_url_parameters(regexp_extract(anchor, _HREF, 1))
            ends_page = (index == size(fragments) - 1) & page.endswith(anchor)
            split_texts = when(
                spans_blocks(anchor),
                _extract_link_texts(anchor, blocks[index], ends_page),
            )
            texts = split_texts.otherwise(array(_strip_markup(anchor)))
            decoded = transform(concat(array(href), texts), _decode_entities)
            return when(is_anchor(anchor), let(decoded, build_link_structs))

        return flatten(array_compact(transform(fragments, parse_anchor)))

    def parse_fragments(fragments: Column) -> Column:
        blocks = when(
            exists(fragments, spans_blocks),
            exclusive_scan(fragments, lit(""), _update_open_blocks),
        )
        return let(blocks, lambda bound_blocks: extract_links(fragments, bound_blocks))

    return let(
        array_remove(regexp_extract_all(page, lit(anchor_or_tag), 1), ""),
        parse_fragments,
    )


def _strip_markup(markup: Column) -> Column:
    return regexp_replace(regexp_replace(markup, f"(?is){_MARKUP}", ""), "\r\n?", "\n")


def _pop_closed_blocks(blocks: Column, tag: Column) -> Column:
    return regexp_replace(concat_ws(":", tag, blocks), _CLOSED_BLOCKS_PATTERN, "")


def _opened(blocks: Column, tag: Column) -> Column:
    opens_block = concat_ws(":", tag, blocks).rlike(_OPENS_BLOCK_PATTERN)
    return when(opens_block, concat_ws(" ", tag, blocks)).otherwise(blocks)


def _update_open_blocks(blocks: Column, markup: Column) -> Column:
    """Return the stack of open blocks after applying the tags in `markup`."""
    matches = regexp_extract_all(
        markup, lit(f"(?is){_TAG_NAME}{_TAG_REST}|{_MARKUP}"), 1
    )
    tags = transform(array_remove(matches, ""), lambda tag: lower(tag))

    def apply_tag(open_blocks: Column, tag: Column) -> Column:
        return let(
            _pop_closed_blocks(open_blocks, tag),
            lambda remaining: _opened(remaining, tag),
        )

    return aggregate(tags, blocks, apply_tag)


def _extract_link_texts(anchor: Column, blocks: Column, ends_page: Column) -> Column:
    """Return the text of each link an anchor produces, given the blocks open at its start.

    The anchor is pushed onto the block stack as `a` and closes with any enclosing block. Later text
    reopens it, but only within the same table cell. `levels` holds the text of the open link and of
    each block open inside it; the next anchor tag turns each level into a separate link.
    """

    def get_cell_offset(open_blocks: Column) -> Column:
        return length(regexp_extract(open_blocks, rf"\b(?:{_CELL_TAGS}) .*", 0))

    def merge_levels(levels: Column) -> Column:
        return array(array_join(levels, ""))

    def handle_tag(state: Column, tag: Column, remaining: Column) -> Column:
        levels = state["levels"]
        open_blocks = _opened(remaining, tag)
        n_levels = array_position(split(remaining, " "), "a").cast("int")
        merged_level = merge_levels(F.slice(levels, n_levels, size(levels)))
        new_level = array_repeat(lit(""), (open_blocks != remaining).cast("int"))
        updated_levels = concat(
            F.slice(levels, 1, n_levels - 1), merged_level, new_level
        )
        ends_link = (n_levels == 0) & (size(levels) > 0)
        return named_struct(
            open=open_blocks,
            home=when(length(remaining) >= state["home"], state["home"]),
            levels=when(n_levels > 0, updated_levels).otherwise(empty_array),
            done=concat(
                state["done"],
                when(ends_link, merge_levels(levels)).otherwise(empty_array),
            ),
        )

    def handle_text(state: Column, text: Column) -> Column:
        levels = state["levels"]
        open_blocks = state["open"]
        inner_level = concat(element_at(levels, -1), text)
        outer_levels = F.slice(levels, 1, size(levels) - 1)
        extended = state.withField("levels", array_append(outer_levels, inner_level))
        should_reopen = (
            (text != "")
            & (get_cell_offset(open_blocks) == state["home"])
            & ~open_blocks.startswith("table ")
        )
        reopened = state.withField("open", concat(lit("a "), open_blocks))
        return (
            when(size(levels) > 0, extended)
            .when(should_reopen, reopened.withField("levels", array(text)))
            .otherwise(state)
        )

    def handle_token(state: Column, token: Column) -> Column:
        tag = token["tag"]
        state_after_tag = let(
            _pop_closed_blocks(state["open"], tag),
            lambda remaining: handle_tag(state, tag, remaining),
        )
        return when(tag == "", handle_text(state, token["text"])).otherwise(
            state_after_tag
        )

    def finish(state: Column) -> Column:
        should_merge = ends_page | state["open"].rlike(r"\btable .*\ba ")
        final_texts = when(should_merge, merge_levels(state["levels"])).otherwise(
            state["levels"]
        )
        return concat(state["done"], final_texts)

    def parse_token(token: Column) -> Column:
        tag = lower(regexp_extract(token, rf"(?i)\A{_TAG_NAME}", 1))
        return named_struct(tag=tag, text=_strip_markup(token))

    empty_array = array().cast("array<string>")
    initial_blocks = concat(lit("a "), blocks)
    initial_state = named_struct(
        open=initial_blocks,
        home=get_cell_offset(blocks),
        levels=array(lit("")),
        done=empty_array,
    )
    tokens = transform(
        regexp_extract_all(anchor, lit(f"(?is){_TAG_OR_INLINE_CONTENT}"), 0),
        parse_token,
    )
    return aggregate(tokens, initial_state, handle_token, finish)


def _escape_url_parameters(href: Column) -> Column:
    """Escape URL parameters such as '&copy=1' and '&notes' so they are not decoded as entities."""
    entity_pattern = (
        f"[a-zA-Z0-9]+;|(?:{'|'.join(_LEGACY_ENTITY_NAMES)})(?![=a-zA-Z0-9])|#"
    )
    return regexp_replace(href, f"&(?!{entity_pattern})", "&amp;")


def _decode_entities(text: Column) -> Column:
    entity_map = from_json(lit(json.dumps(_ENTITIES)), "map<string,string>")

    def decode_leading_entity(fragment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            replacement = when(
                entity.startswith("&#"), _decode_numeric_entity(entity)
            ).when(entity != "", try_element_at(entity_map, entity))
            return concat(replacement, substr(fragment, length(entity) + 1))

        candidates = array(
            *(regexp_extract(fragment, pattern, 0) for pattern in _ENTITY_PATTERNS)
        )
        decoded = get(array_compact(transform(candidates, replace_entity)), 0)
        return coalesce(when(fragment.startswith("&"), decoded), fragment)

    decoded_text = array_join(
        transform(split(text, "(?=&)"), decode_leading_entity), ""
    )
    return when(text.contains("&"), decoded_text).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity like '&#44;' or '&#x2C;'. As in browsers, 128-159 map to Windows-1252."""
    digits = regexp_extract(entity, r"\A&#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    code_point = (
        when(entity.ilike("&#x%"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    control_bytes = bytes(range(128, 160))
    cp1252_chars = "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in control_bytes
    )
    remapped = translate(character, control_bytes.decode("latin-1"), cp1252_chars)
    return when(is_valid, remapped).otherwise("\ufffd")
