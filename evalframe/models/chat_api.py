"""Models and judges behind the widely used ``/chat/completions`` and ``/completions`` HTTP interface."""

import json
import os
import urllib.request
from dataclasses import dataclass

from evalframe.models import Completion, Endpoint, Model, Prompt, Reply, Request
from evalframe.models.concurrency import ConcurrencyConfig, make_concurrent_model
from evalframe.settings import MAX_NEW_TOKENS


@dataclass(frozen=True)
class ChatApi:
    """Loaders for one provider: hand a job ``api.chat_model``, ``api.text_model`` or ``api.endpoint``.

    Decoding is greedy. A served adapter is addressed by its own name. The key is read on the executors
    from the environment variable ``key_variable``, so it appears in no plan, log or stored file.
    """

    base_url: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    max_new_tokens: int = MAX_NEW_TOKENS
    concurrency: ConcurrencyConfig = ConcurrencyConfig()

    @property
    def declared_identity(self) -> tuple:
        """Another key, timeout or concurrency changes no result, so stored ones stay in use."""
        return self.base_url.rstrip("/"), self.max_new_tokens

    def chat_model(self, name: str, adapter: str | None) -> Model:
        """For prompts without chat markers: the server applies the model's template."""

        def answer(prompt: Prompt) -> Completion:
            text, usage = self._chat(
                adapter or name, prompt.text, max_tokens=self.max_new_tokens
            )
            return Completion(text.strip(), usage.get("prompt_tokens"))

        self._require_key()
        return make_concurrent_model(answer, self.concurrency)

    def text_model(self, name: str, adapter: str | None) -> Model:
        """For prompts that already have their chat markers."""

        def answer(prompt: Prompt) -> Completion:
            options = {"prompt": prompt.text, "max_tokens": self.max_new_tokens}
            choice, usage = self._post("completions", adapter or name, **options)
            return Completion(choice["text"].strip(), usage.get("prompt_tokens"))

        self._require_key()
        return make_concurrent_model(answer, self.concurrency)

    def endpoint(self, judge: str) -> Endpoint:
        """One attempt per request. Pacing and retries are left to the job."""

        def send(request: Request) -> Reply:
            json_mode = (
                {"response_format": {"type": "json_object"}}
                if request.reply_schema
                else {}
            )
            text, usage = self._chat(
                judge, request.text, max_tokens=request.max_tokens, **json_mode
            )
            return Reply(text, usage.get("total_tokens"))

        self._require_key()
        return send

    def _require_key(self) -> None:
        """A missing key should end the job as it loads, not fail every request."""
        if self.key_variable and self.key_variable not in os.environ:
            raise RuntimeError(
                f"the environment variable {self.key_variable} is not set on the executors"
            )

    def _chat(self, model: str, content: str, **options: object) -> tuple[str, dict]:
        messages = [{"role": "user", "content": content}]
        choice, usage = self._post(
            "chat/completions", model, messages=messages, **options
        )
        return choice["message"]["content"] or "", usage

    def _post(self, route: str, model: str, **options: object) -> tuple[dict, dict]:
        body = json.dumps({"model": model, "temperature": 0, **options}).encode()
        url = f"{self.base_url.rstrip('/')}/{route}"
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            result = json.load(response)
        return result["choices"][0], result.get("usage") or {}
