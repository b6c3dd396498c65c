"""Structured Streaming jobs over the live price feed.

* :mod:`barflow.streaming.prices` keeps a keyed latest-price table current.
* :mod:`barflow.streaming.bars` emits tumbling bars once they are complete.
* :mod:`barflow.streaming.late_ticks` emits bars and sets aside every tick that came too late.
* :mod:`barflow.streaming.engine` lands ticks and derives signals, trade
  events and a status snapshot from them on every micro-batch.

Every job reads the feed with an explicit schema, writes through a
checkpoint, and writes each micro-batch idempotently, so a restart from the
checkpoint neither loses nor repeats output.
"""
