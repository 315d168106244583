"""A layered warehouse for the India, USA and UK sales feeds, and the analytics built on it."""
