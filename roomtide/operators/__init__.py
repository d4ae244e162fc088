"""DataFrame transformations that build and audit the demand panels."""
