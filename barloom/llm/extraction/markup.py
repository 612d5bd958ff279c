"""Tag groups and hints for classifying HTML elements by their tag and attributes."""

import re

# Block elements grouped by function, plus form controls.
TAG_GROUPS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre",
    "figure": "figure figcaption",
    "article": "article main",
    "landmark": "nav aside header footer address dialog",
    "control": "form fieldset legend label button select option",
    "container": "div section center details",
}
# Tag names and attribute keywords that hint at the purpose of a page section.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": """breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination
        skip tabs toc toolbar topnav""",
    "header": "banner brand hdr head header logo masthead top topbar",
    "footer": "address bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": """aside complementary more popular rail recommended related side sidebar teaser
        teasers trending widget widgets""",
    "notice": """alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr modal
        notice notices notification overlay paywall popup""",
    "advert": """ad ads adsense adslot adv advert advertisement advertising adverts promo promoted
        promotion sponsor sponsored""",
    "form": "button form label login newsletter search select signin signup subscribe subscription",
    "comments": """comment comments discussion feedback replies reply respond responses reviews
        thread""",
    "social": "author byline follow meta share sharing social tags",
}

GROUP_BY_TAG = {
    tag: index for index, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
INLINE_GROUP = len(TAG_GROUPS)
# Hints are bit flags in HINT_WORDS order. Every flag except the first indicates boilerplate.
CONTENT_HINT = 1
HIDDEN_HINT = 1 << len(HINT_WORDS)

_HINT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_HIDDEN_TAGS = frozenset("audio canvas datalist object svg template video".split())
_HINT_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" describe an element's contents or topic rather than its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_hints(tag: str, attributes: str) -> int:
    """Return an opening tag's hint bitmask, tokenizing names such as ``mainNav`` or ``ad_slot``."""
    hints = HIDDEN_HINT if tag in _HIDDEN_TAGS else _HINT_BY_WORD.get(tag, 0)
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes) if attributes else ():
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for token in _NAME_PART_PATTERN.findall(_QUALIFIER_PATTERN.sub("", value)):
                hints |= _HINT_BY_WORD.get(token.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints |= HIDDEN_HINT
    return hints
