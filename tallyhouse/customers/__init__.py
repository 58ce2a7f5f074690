"""Customer lifecycle analysis over an online shop's star schema."""
