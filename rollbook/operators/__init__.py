"""Generic DataFrame transformations, independent of the student domain and the store."""
