"""Deployment parameters of the shop's two capture services."""

from rowtide.spec import ORDERS, ORDERS_IMAGE

# Topic prefix of the capture service publishing flat messages (new row only).
FLAT_PREFIX = "opsdb"
# Topic prefix of the capture service publishing full change envelopes.
ENVELOPE_PREFIX = "opsraw"
# Largest number of records one micro-batch may take from the log.
BATCH_CAP = 20000

ORDERS_TOPIC = ORDERS.topic(FLAT_PREFIX)
ENVELOPE_ORDERS_TOPIC = ORDERS_IMAGE.topic(ENVELOPE_PREFIX)
