"""Analytics on preferred-vintage figures by organisation, group, series and vintage."""
