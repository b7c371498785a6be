"""Research analytics on earnings calls, statements and speakers."""
