"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package. Its operators share these conventions:

- Each input row is one document. IDs are read as 64-bit integers and may be null or duplicated.
- Null text is treated as empty unless an operator documents otherwise. Texts are always read in full.
- Only the specified columns are read, so other columns may have any name.
"""

from tallyhouse.plans.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
