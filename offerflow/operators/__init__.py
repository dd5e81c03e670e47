"""DataFrame -> DataFrame operators of the offer-decisioning engine."""
