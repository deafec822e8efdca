"""Dead letters: writing, analysing and redriving them."""
