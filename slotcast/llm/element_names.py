"""Detect boilerplate HTML elements from their ids, classes and roles."""

from __future__ import annotations

import re
from functools import lru_cache

# Words that identify the boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)

# Classes like has-sidebar or tag-social describe an element's state or topic, not its purpose.
_MODIFIER_CLASS = re.compile(r" (has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("(?<![A-Za-z0-9])([A-Za-z]+)[0-9]*(?![A-Za-z0-9])")
_CAMEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(1 << 12)
def name_words(label: str) -> frozenset[str]:
    """Split a label into lowercase words, ignoring generated names that mix letters and digits."""
    parts = _NAME_PART.findall(_MODIFIER_CLASS.sub("", label))
    return frozenset(map(str.lower, _CAMEL_WORD.findall(" ".join(parts))))


def has_boilerplate_name(label: str) -> bool:
    """Return whether a label contains any of the ``BOILERPLATE_WORDS``."""
    return not BOILERPLATE_WORDS.isdisjoint(name_words(label))
