"""Feature preparation: scaling, encoding, selection and projection."""
