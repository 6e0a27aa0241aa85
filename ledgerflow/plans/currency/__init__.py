"""Impact of exchange rates, including missing rates, on USD amounts."""
