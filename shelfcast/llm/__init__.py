"""Operators that turn a table of documents into language-model training data.

Documents have `doc_id` and `text` columns; some operators also read `source` or `lang`. Unless an operator
documents otherwise:

- null text is treated as an empty string, and long text is never truncated;
- a null `doc_id` is treated as a regular id, and each duplicate row gets its own copy of the same result;
- empty input produces an empty result with the usual schema;
- other columns pass through, unless overwritten by a result column of the same name.

Nothing else in the library depends on this package.
"""
