"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and read no
other columns unless documented. Fitting a model and applying it are separate steps. ``queries``
provides built-in jobs that run on a dataset directory. Nothing else in the library depends on this
package.
"""

from wickline.session import register_module_by_value

register_module_by_value("wickline")
