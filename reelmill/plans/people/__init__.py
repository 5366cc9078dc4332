"""Film credits, career histories and the collaboration network."""
