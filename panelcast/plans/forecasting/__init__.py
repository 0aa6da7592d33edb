"""Jobs that fit, tune and combine forecasters."""
