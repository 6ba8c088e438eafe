"""Structured Streaming jobs that update tables incrementally as files arrive.

Bills get corrected and records can arrive years late, so no watermark could safely expire a key.
The jobs therefore keep their state in warehouse tables rather than in the state store. Each
micro-batch reads only the affected months or days and writes about as many rows as it receives.
"""
