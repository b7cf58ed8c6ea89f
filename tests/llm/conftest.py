"""The corpus tools' tests use the session of the tests above them."""
