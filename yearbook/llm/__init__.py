"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. `jobs` applies each operator to a data directory.
"""

from yearbook.functions.shipping import register_module_by_value

register_module_by_value(__name__)
