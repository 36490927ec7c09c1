"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Tidebook depends on this package.
"""

from tidebook.session import register_module_by_value

register_module_by_value(__name__)
