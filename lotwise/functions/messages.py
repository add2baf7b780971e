"""Templates and rendering for user-facing messages: alerts, the digest and bot replies."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, initcap, lit, when

from lotwise.functions.formats import (
    render_template,
    money,
    format_or_unknown,
    percent,
    shortest_decimal,
    significant,
)
from lotwise.functions.scoring import HIGH_FLOOR
from lotwise.functions.text import escape_html, empty_to_null

SENDER = "Avisos"
BLOCK_SEPARATOR = "\n\n"

# The alert report: a header, one block per opportunity with its checklist, and a footer.
ALERT_HEADER = """\
🏠 *ALERTA · {sender}*
{n_candidates} oportunidad(es) preliminar(es).
Cifras antes de remodelación, impuestos, financiación y venta."""
ALERT_BLOCK = """\
*{rank_no}. Puntaje {puntaje}/100 · {localidad}*
{title}
Compra: {precio} · Área: {area_m2} m²
Valor/m²: {valor_m2} · descuento estimado: {descuento_mercado}
ARV preliminar: {arv_preliminar} · margen bruto: {margen_bruto_preliminar}
Comparables: {numero_comparables} · confianza {confianza}.{signals}
*Criterios:*
{checklist}
{link}"""
ALERT_SIGNALS = "\nSeñales: {senales_texto}."
ALERT_UNTITLED = "Sin título"
ALERT_TITLE_LENGTH = 100
ALERT_FOOTER = (
    "⚠️ Preselección automática; requiere validar estado jurídico, visita, "
    "presupuesto de obra y comparables cerrados."
)
CHECKLIST = """\
• Ubicación: {ubicacion_objetivo} · Parqueadero: {parking}
• Alcobas/microzona: {alcobas_adecuadas} · Antigüedad: {antiguedad_adecuada}
• Ascensor: {ascensor_confirmado} · {floor}
• Administración: {administracion_baja} · Exterior: {exterior_confirmado}
• Buena vista: {vista_confirmada}"""
# Checklist labels for each criterion: (met, failed).
CHECKLIST_WORDS = {
    "ubicacion_objetivo": (
        "zona amplia; validar corredor exacto",
        "fuera del corredor",
    ),
    "alcobas_adecuadas": ("acordes", "no ideales"),
    "antiguedad_adecuada": ("posterior a 1998", "anterior a 1998"),
    "ascensor_confirmado": ("confirmado", "sin ascensor"),
    "administracion_baja": ("baja frente a pares", "alta frente a pares"),
    "exterior_confirmado": ("sí", "no"),
    "vista_confirmada": ("sí", "no"),
}

# The digest: a header and one block per new listing, or a notice if there are no new listings.
DIGEST_HEADER = """\
🏠 <b>{sender} · {run_date}</b>
<b>{n_new}</b> propiedades nuevas · ordenadas por valor/m² ↑
Mediana: <b>{median_m2}/m²</b> · P25: <b>{p25_m2}/m²</b>"""
DIGEST_BLOCK = """\
<b>#{rank_no}</b> · <b>{valor_m2}/m²</b>
{title}
💰 {precio} · 📐 {area} · 🛏 {habitaciones}h · 🚿 {banos}b
<a href="{link}">Ver propiedad</a>"""
DIGEST_UNTITLED = "Sin titulo"
DIGEST_TITLE_LENGTH = 80
DIGEST_NOTHING_NEW = "🏠 <b>{sender} {run_date}</b>\nNo hay propiedades nuevas hoy."

# Replies to the bot's three commands.
HELP_REPLY = """\
🏠 <b>{sender}</b>
Recibiras el listado diario de apartamentos en Chapinero/Usaquen ordenados por mejor valor/m², \
todos los dias ~9:00 AM.

Comandos:
• /start — suscribirte
• /stop — dejar de recibir
• /help — esta ayuda"""
REPLIES = {
    "start": "¡Hola {first_name}! Ya estas suscrito a {sender} 🏠\n" + HELP_REPLY,
    "stop": "Te dimos de baja. Vuelve con /start cuando quieras. 👋",
    "help": HELP_REPLY,
}


def format_criterion(flag: Column, met: str, failed: str) -> Column:
    """Format a nullable boolean as met, failed or pending. ``met`` and ``failed`` are templates."""
    return (
        when(flag, render_template(f"✅ {met}"))
        .when(~flag, render_template(f"❌ {failed}"))
        .otherwise("❓ pendiente")
    )


@cache
def checklist() -> Column:
    """Render the five-line checklist for a scored listing."""
    floor = col("piso")
    return render_template(
        CHECKLIST,
        **{
            name: format_criterion(col(name), *labels)
            for name, labels in CHECKLIST_WORDS.items()
        },
        parking=format_criterion(
            col("parqueaderos") >= 1, "{parqueaderos} propio(s)", "sin parqueadero"
        ),
        floor=when(floor >= HIGH_FLOOR, render_template("✅ piso alto ({piso})"))
        .when(floor < HIGH_FLOOR, render_template("➖ piso {piso} aceptable"))
        .otherwise("❓ piso pendiente"),
    )


@cache
def alert_block() -> Column:
    """Render the alert report block for a ranked opportunity."""
    amount_cols = ("precio", "valor_m2", "arv_preliminar", "margen_bruto_preliminar")
    title = coalesce(empty_to_null("title"), lit(ALERT_UNTITLED))
    return render_template(
        ALERT_BLOCK,
        **{name: money(name) for name in amount_cols},
        localidad=initcap("localidad"),
        title=title.substr(1, ALERT_TITLE_LENGTH),
        area_m2=significant(col("area_m2")),
        descuento_mercado=percent(col("descuento_mercado")),
        signals=when(
            col("senales_texto") != "", render_template(ALERT_SIGNALS)
        ).otherwise(""),
        checklist=checklist(),
    )


def render_alert_report(blocks: Column, sender: str = SENDER) -> Column:
    """Render a report from an array of alert blocks, adding the header and footer."""
    return concat_ws(
        BLOCK_SEPARATOR,
        render_template(ALERT_HEADER, sender=sender),
        blocks,
        lit(ALERT_FOOTER),
    )


@cache
def digest_block() -> Column:
    """Render the digest block for a ranked listing."""
    title = coalesce(empty_to_null("title"), lit(DIGEST_UNTITLED))
    return render_template(
        DIGEST_BLOCK,
        valor_m2=money("valor_m2"),
        precio=money("precio"),
        title=escape_html(title).substr(1, DIGEST_TITLE_LENGTH),
        area=format_or_unknown(concat(shortest_decimal(col("area_m2")), lit(" m²"))),
        habitaciones=format_or_unknown(col("habitaciones")),
        banos=format_or_unknown(col("banos")),
        link=escape_html(col("link")),
    )


def render_digest_header(sender: str = SENDER) -> Column:
    """Render the daily digest header with statistics, or a notice if there are no new listings."""
    # Round to four decimals so interpolation error does not lose a whole peso on truncation.
    stats = {name: money(F.round(name, 4)) for name in ("median_m2", "p25_m2")}
    return when(
        col("n_new") > 0, render_template(DIGEST_HEADER, sender=sender, **stats)
    ).otherwise(render_template(DIGEST_NOTHING_NEW, sender=sender))


def render_reply(command: Column, sender: str = SENDER) -> Column:
    """Render the bot's reply to a command, or return null if the command is not recognised."""
    return coalesce(
        *(
            when(command == name, render_template(template, sender=sender))
            for name, template in REPLIES.items()
        )
    )
