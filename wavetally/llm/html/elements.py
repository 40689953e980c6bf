"""Element categories and parsing rules from the HTML standard."""


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Elements that have no content or end tag.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is parsed as raw text until the matching end tag.
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
# Elements whose content is not rendered by a browser with scripting enabled.
UNRENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)

HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")

# Block elements with vertical margins, followed by the full set of block elements.
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | _tag_set("blockquote dl figure hr p table")
)
BLOCK_TAGS = PARAGRAPH_TAGS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav search section summary"
)

# Scope boundaries that stop the search for an open element to close.
SCOPE_TAGS = _tag_set("applet caption marquee object table td template th")
TABLE_SCOPE_TAGS = _tag_set("table template")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries for that search.
IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), SCOPE_TAGS | LIST_TAGS),
    "a": (_tag_set("a"), SCOPE_TAGS | BLOCK_TAGS),
    "button": (_tag_set("button"), SCOPE_TAGS),
    "option": (_tag_set("option"), SCOPE_TAGS),
    "optgroup": (_tag_set("optgroup option"), SCOPE_TAGS),
    "tr": (CELL_TAGS | _tag_set("caption tr"), TABLE_SCOPE_TAGS),
    "table": (_tag_set("table"), SCOPE_TAGS - {"table"}),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)),
}
