"""DataFrame transformations. None of them modify stored or published tables."""
